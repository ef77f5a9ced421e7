WITH sheet_rows AS (SELECT outcode, pincode, count(*) AS n_rows FROM search_areas GROUP BY ALL)
SELECT outcode, pincode, 'repeated' AS fault, n_rows FROM sheet_rows WHERE n_rows > 1
UNION ALL SELECT outcode, pincode, 'lower_case', n_rows FROM sheet_rows WHERE regexp_matches(pincode, '\p{Ll}')
UNION ALL SELECT outcode, pincode, 'no_outcode', n_rows FROM sheet_rows
WHERE regexp_full_match(coalesce(outcode, ''), '[\t-\r\x{85}\p{Z}]*')
UNION ALL SELECT outcode, pincode, 'no_pincode', n_rows FROM sheet_rows
WHERE regexp_full_match(coalesce(pincode, ''), '[\t-\r\x{85}\p{Z}]*')
UNION ALL SELECT outcode, pincode, 'outer_space', n_rows FROM sheet_rows
WHERE len([1 FOR code IN [outcode, pincode] IF regexp_matches(code, '^[\t-\r\x{85}\p{Z}]|[\t-\r\x{85}\p{Z}]$')]) > 0
