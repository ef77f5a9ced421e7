WITH worded AS (
    SELECT *,
        CASE transactiontype WHEN 'buy' THEN 'sale' WHEN 'sale' THEN 'sale' WHEN 'rent' THEN 'rent' END AS deal,
        round(CASE WHEN deal = 'sale' THEN price WHEN deal = 'rent' THEN CASE rent_freq
            WHEN 'monthly' THEN price WHEN 'pcm' THEN price WHEN 'weekly' THEN price * 52 / 12
            WHEN 'pw' THEN price * 52 / 12 WHEN 'quarterly' THEN price / 3 WHEN 'yearly' THEN price / 12 END
        END) AS pounds,
        latitude BETWEEN -90 AND 90 AND longitude BETWEEN -180 AND 180
            AND NOT (latitude = 0 AND longitude = 0) AS is_placed
    FROM current_rows
)
SELECT row_id, listing_source, property_id, deal,
    if(price_currency IN ('GBP', '£') AND isfinite(pounds) AND pounds > 0, pounds, NULL) AS amount, bedrooms,
    [upper(word) FOR word IN regexp_extract_all(displayaddress, '[A-Za-z0-9]+')
        IF regexp_full_match(upper(word), '[A-Z]{1,3}[0-9]{1,2}[A-Z]?')][-1] AS district,
    nullif(trim(regexp_replace(lower(agent), '[\t-\r\x{85}\p{Z}]+', ' ', 'g')), '') AS agent_name,
    if(is_placed, latitude, NULL) AS latitude, if(is_placed, longitude, NULL) AS longitude, first_seen, last_seen
FROM worded
