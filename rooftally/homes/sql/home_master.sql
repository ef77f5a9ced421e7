SELECT home_id, count(*) AS n_listings, string_agg(DISTINCT listing_source, '+' ORDER BY listing_source) AS sources,
    min(first_seen) AS first_seen, max(last_seen) AS last_seen,
    any_value(deal ORDER BY last_seen DESC, row_id DESC) AS deal,
    any_value(amount ORDER BY last_seen DESC, row_id DESC) AS amount,
    any_value(bedrooms ORDER BY last_seen DESC, row_id DESC) AS bedrooms,
    any_value(district ORDER BY last_seen DESC, row_id DESC) AS district,
    any_value(agent_name ORDER BY last_seen DESC, row_id DESC) AS agent_name,
    min(amount) AS lowest_amount
FROM home_clusters
JOIN listings_harmonised USING (row_id)
GROUP BY home_id
