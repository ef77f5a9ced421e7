-- The archive and the captured listings as one table, numbered in order of loading.
WITH both_inputs AS (
    SELECT *, false AS is_captured FROM listing_archive
    UNION ALL BY NAME SELECT *, true AS is_captured FROM listings_dedup
)
SELECT * EXCLUDE (is_captured, capture_id, entry_no) REPLACE (
    row_number() OVER (ORDER BY is_captured, row_id, run_date, listing_source, capture_id, entry_no) AS row_id)
FROM both_inputs
