SELECT *, min(run_date) OVER listing AS first_seen, run_date AS last_seen, count(*) OVER listing AS n_rows
FROM listing_archive
WHERE property_id IS NOT NULL
WINDOW listing AS (PARTITION BY listing_source, property_id)
QUALIFY row_number() OVER (listing ORDER BY run_date DESC, row_id DESC) = 1
