WITH known AS (
    FROM portal_c_links
    UNION SELECT run_date, listing_url FROM listing_archive WHERE listing_source = 'c'
)
SELECT *
FROM portal_c_links AS link
WHERE NOT EXISTS (FROM known WHERE rtrim(known.url, '/') = rtrim(link.url, '/') AND known.run_date < link.run_date)
