WITH arrivals AS (
    SELECT home_id, listing_source, min(first_seen) AS arrived
    FROM home_clusters
    JOIN listings_harmonised USING (row_id)
    GROUP BY ALL
), homes AS (
    SELECT string_agg(listing_source, '+' ORDER BY listing_source) AS sources,
        arg_min(listing_source, arrived) AS leader, list(arrived ORDER BY arrived)[2] - min(arrived) AS lead_days
    FROM arrivals
    GROUP BY home_id
)
SELECT sources, if(lead_days = 0, 'tie', leader) AS first_source, count(*) AS n_homes, avg(lead_days) AS mean_lead_days
FROM homes
GROUP BY ALL
