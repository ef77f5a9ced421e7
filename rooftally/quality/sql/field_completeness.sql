WITH cleaned AS (
    SELECT * EXCLUDE (row_id) REPLACE (
        if(isnan(price), NULL, price) AS price, if(isnan(latitude), NULL, latitude) AS latitude,
        if(isnan(longitude), NULL, longitude) AS longitude)
    FROM listing_archive
), texts AS (
    SELECT run_date, listing_source AS source, COLUMNS(* EXCLUDE (run_date))::VARCHAR FROM cleaned
)
SELECT run_date, source AS listing_source, column_name, count(*) AS n_rows, n_rows - count(value) AS n_null,
    count(*) FILTER (regexp_full_match(value, '[\t-\r\x{85}\p{Z}]*')) AS n_blank,
    (n_rows - n_null - n_blank) / n_rows AS filled_share
FROM texts UNPIVOT INCLUDE NULLS (value FOR column_name IN (COLUMNS(* EXCLUDE (run_date, source))))
GROUP BY run_date, source, column_name
