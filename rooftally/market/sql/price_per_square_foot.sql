WITH sized AS (
    SELECT district, deal, amount,
        regexp_extract(replace(lower(displaysize), ',', ''), '(\d+(?:\.\d+)?) *sq\.? (ft|m)', ['n', 'unit']) AS size,
        try_cast(size['n'] AS DOUBLE) * if(size['unit'] = 'm', 10.7639, 1) AS sq_ft
    FROM listings_harmonised
    JOIN listing_archive USING (row_id)
)
SELECT district, deal, count(*) AS n_listings, median(sq_ft) AS median_sq_ft, median(amount / sq_ft) AS median_per_sq_ft
FROM sized
WHERE district IS NOT NULL AND amount IS NOT NULL AND sq_ft > 0
GROUP BY ALL
