SELECT run_date, listing_source, transactionType,
    count(*) AS n_rows, count(DISTINCT property_id) AS n_listings, count(price) AS n_priced
FROM listings_unified
GROUP BY ALL
