WITH banded AS (
    SELECT deal, amount, listings.listing_source AS source,
        CASE WHEN commercial THEN 'commercial' WHEN students THEN 'students' WHEN development THEN 'development'
            ELSE 'standard' END AS kind,
        CASE WHEN listings.bedrooms BETWEEN 0 AND 4 THEN listings.bedrooms::VARCHAR
            WHEN listings.bedrooms > 4 THEN '5+' ELSE 'unknown' END AS band
    FROM listings_harmonised AS listings
    JOIN listing_archive USING (row_id)
    WHERE deal IS NOT NULL
)
SELECT deal, coalesce(source, 'all') AS listing_source, coalesce(kind, 'all') AS segment,
    coalesce(band, 'all') AS bedroom_band, count(*) AS n_listings, count(amount) AS n_priced,
    median(amount) AS median_amount
FROM banded
GROUP BY deal, CUBE (source, kind, band)
