SELECT agent_name, deal, count(*) AS n_listings, count(DISTINCT district) AS n_districts,
    count(DISTINCT listing_source)::INT AS n_sources, median(amount) AS median_amount,
    avg(coalesce(was_cut, 0)) AS cut_rate
FROM listings_harmonised
LEFT JOIN (SELECT DISTINCT listing_source, property_id, 1 AS was_cut FROM price_reductions)
    USING (listing_source, property_id)
WHERE agent_name IS NOT NULL AND deal IS NOT NULL
GROUP BY ALL
