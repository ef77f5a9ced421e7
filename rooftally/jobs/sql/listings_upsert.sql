WITH sightings AS (
    SELECT listing_source, property_id, transactionType, price, price_currency, rent_freq, displayAddress, agent,
        run_date, NULL AS row_id
    FROM listings_dedup
    UNION ALL
    SELECT listing_source, property_id, transactiontype, price, price_currency, rent_freq, displayaddress, agent,
        run_date, row_id
    FROM listing_archive
)
SELECT * EXCLUDE (run_date, row_id), min(run_date) OVER listing AS first_seen, run_date AS last_seen,
    CASE WHEN count(row_id) OVER listing = 0 THEN 'inserted' WHEN row_id IS NULL THEN 'updated' ELSE 'kept' END
        AS action
FROM sightings
WHERE property_id IS NOT NULL
WINDOW listing AS (PARTITION BY listing_source, property_id)
QUALIFY row_number() OVER (listing ORDER BY run_date DESC, row_id DESC NULLS FIRST) = 1
