SELECT run_date, listing_source,
    count(*) AS n_rows, count(DISTINCT property_id) AS n_listings, count(DISTINCT capture_id) AS n_captures
FROM listings_unified
GROUP BY ALL
