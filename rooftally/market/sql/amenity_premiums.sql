WITH ratios AS (
    SELECT row_id, deal, amount / median(amount) OVER (PARTITION BY district, deal, bedrooms) AS ratio
    FROM listings_harmonised
    WHERE district IS NOT NULL AND bedrooms IS NOT NULL AND amount IS NOT NULL
), worded AS (
    SELECT deal, ratio, [lower(word) FOR word IN regexp_extract_all(coalesce(description, ''), '[A-Za-z]+')] AS words,
        unnest(['garden', 'parking', 'balcony', 'garage', 'lift', 'furnished', 'refurbished']) AS amenity
    FROM ratios
    JOIN listing_archive USING (row_id)
)
SELECT deal, amenity, count(*) FILTER (is_named) AS n_with, count(*) FILTER (NOT is_named) AS n_without,
    median(ratio) FILTER (is_named) AS ratio_with, median(ratio) FILTER (NOT is_named) AS ratio_without
FROM (SELECT *, list_contains(words, amenity) AS is_named FROM worded)
GROUP BY ALL
