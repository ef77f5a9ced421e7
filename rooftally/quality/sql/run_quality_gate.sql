WITH counts AS (
    SELECT listing_source, run_date, count(*) AS n_rows,
        count(*) FILTER (property_id IS NOT NULL AND isfinite(price) AND price > 0) AS n_usable
    FROM listing_archive
    GROUP BY ALL
), days AS (
    SELECT unnest(generate_series(min(run_date), max(run_date), INTERVAL 1 DAY))::DATE AS run_date FROM listing_archive
), exports AS (
    SELECT listing_source, run_date, coalesce(n_rows, 0) AS n_rows, coalesce(n_usable, 0) AS n_usable, (
        SELECT avg(earlier.n_usable) FROM counts AS earlier
        WHERE earlier.listing_source = planned.listing_source AND planned.run_date - earlier.run_date IN (7, 14, 21, 28)
    ) AS expected_usable
    FROM (SELECT unnest(['a', 'b', 'c']) AS listing_source, run_date FROM days) AS planned
    LEFT JOIN counts USING (listing_source, run_date)
)
SELECT *,
    CASE WHEN n_rows = 0 THEN 'missing' WHEN n_usable = 0 OR 2 * n_usable < expected_usable THEN 'held'
        ELSE 'published' END AS verdict,
    if(verdict = 'published', n_rows, 0) AS n_published
FROM exports
