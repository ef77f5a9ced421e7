WITH texts AS (
    SELECT capture_id, entry ->> '$.price' AS price_text,
        json_extract(entry, '$."for-sale?"')::VARCHAR IS DISTINCT FROM 'true' AS is_rent,
        regexp_extract_all(price_text, '[^\t-\r\x{85}\p{Z}]+') AS tokens,
        try_cast(regexp_replace(if(is_rent, tokens[1], price_text), '[^0-9.]', '', 'g') AS DOUBLE) AS number,
        is_rent AND (len(tokens) = 0 OR (len(tokens) = 1 AND number IS NOT NULL)) AS too_short
    FROM captured_entries
    WHERE page_kind = 'detail' AND json_type(entry, '$.price') = 'VARCHAR'
)
SELECT capture_id, price_text, CASE WHEN NOT too_short THEN number END AS price,
    CASE WHEN price IS NOT NULL THEN price_text[1] END AS price_currency,
    CASE WHEN price IS NOT NULL AND is_rent THEN tokens[2] END AS rent_freq, too_short
FROM texts
