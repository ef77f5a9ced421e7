SELECT capture_id, entry_no, entry ->> '$.price' AS price_text,
    try_cast(regexp_replace(price_text, '[^0-9.]', '', 'g') AS DOUBLE) AS price,
    CASE WHEN price IS NOT NULL THEN price_text[1] END AS price_currency,
    CASE WHEN price IS NOT NULL AND search_type = 'rent'
        THEN regexp_extract_all(price_text, '[^\t-\r\x{85}\p{Z}]+')[-1] END AS rent_freq
FROM captured_entries
WHERE portal = 'b' AND json_type(entry, '$.price') = 'VARCHAR'
