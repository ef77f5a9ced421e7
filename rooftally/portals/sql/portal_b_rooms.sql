WITH icons AS (
    SELECT capture_id, entry_no,
        [f FOR f IN json_extract(entry, '$.features[*]') IF (f ->> '$.iconId') = 'bed'][1] AS bed,
        [f FOR f IN json_extract(entry, '$.features[*]') IF (f ->> '$.iconId') = 'bath'][1] AS bath
    FROM captured_entries
    WHERE portal = 'b' AND json_type(entry, '$.features') = 'ARRAY'
)
SELECT capture_id, entry_no,
    if(bath IS NULL, NULL, try_cast(regexp_extract(bed ->> '$.content', '^-?\d+(\.0)?$') AS INT)) AS bedrooms,
    if(bed IS NULL, NULL, try_cast(regexp_extract(bath ->> '$.content', '^-?\d+(\.0)?$') AS INT)) AS bathrooms
FROM icons
