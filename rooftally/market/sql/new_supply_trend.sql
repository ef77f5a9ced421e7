WITH period AS (
    SELECT generate_series(min(run_date), max(run_date), INTERVAL 1 DAY)::DATE[] FROM listing_archive
), calendar AS (
    SELECT *, unnest((FROM period)) AS listed_on
    FROM (SELECT DISTINCT district, deal FROM listings_harmonised WHERE district IS NOT NULL AND deal IS NOT NULL)
)
SELECT district, deal, listed_on, count(row_id) AS n_new,
    avg(count(row_id)) OVER (PARTITION BY district, deal ORDER BY listed_on ROWS 6 PRECEDING) AS mean_7d
FROM calendar
LEFT JOIN (SELECT *, first_seen AS listed_on FROM listings_harmonised) USING (district, deal, listed_on)
GROUP BY district, deal, listed_on
