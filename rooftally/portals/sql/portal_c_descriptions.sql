SELECT capture_id, trim(regexp_replace(
    regexp_replace(entry ->> '$.description', '<.*?>', ' ', 'g') || ' '
        || coalesce(array_to_string(entry ->> '$.features[*].feature', ', '), ''),
    '[\t-\r\x{85}\p{Z}]+', ' ', 'g')) AS description
FROM captured_entries
ANTI JOIN detail_rejects USING (capture_id)
WHERE page_kind = 'detail'
