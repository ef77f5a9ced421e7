WITH runs AS (
    SELECT run_date, listing_source, count(DISTINCT property_id) AS n_listings,
        count(property_id) - n_listings AS n_repeats, count(*) - count(property_id) AS n_without_id
    FROM listing_archive
    GROUP BY run_date, listing_source
)
SELECT run_date, listing_source, count(*) FILTER (version = 1) AS n_new, count(*) FILTER (version > 1) AS n_repriced,
    n_listings - count(version) AS n_unchanged, n_repeats, n_without_id
FROM runs
LEFT JOIN (SELECT valid_from AS run_date, listing_source, version FROM price_history) USING (run_date, listing_source)
GROUP BY run_date, listing_source, n_listings, n_repeats, n_without_id
