WITH worded AS (
    SELECT *,
        CASE transactionType WHEN 'buy' THEN 'sale' WHEN 'sale' THEN 'sale' WHEN 'rent' THEN 'rent' END AS deal,
        round(CASE WHEN deal = 'sale' THEN price WHEN deal = 'rent' THEN CASE rent_freq
            WHEN 'monthly' THEN price WHEN 'pcm' THEN price WHEN 'weekly' THEN price * 52 / 12
            WHEN 'pw' THEN price * 52 / 12 WHEN 'quarterly' THEN price / 3 WHEN 'yearly' THEN price / 12 END
        END) AS amount
    FROM listings_dedup
)
SELECT listing_source, property_id, run_date, deal, amount, bedrooms, latitude, longitude, listing_url
FROM worded
WHERE property_id IS NOT NULL AND price_currency IN ('GBP', '£') AND isfinite(amount) AND amount > 0
    AND latitude BETWEEN -90 AND 90 AND longitude BETWEEN -180 AND 180 AND NOT (latitude = 0 AND longitude = 0)
