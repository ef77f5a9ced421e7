WITH shown AS (
    SELECT *, regexp_extract(body,
        '<span\s[^>]*?class="(?:[^"]* )?searchHeader-resultCount(?: [^"]*)?"[^>]*>([^<]*)</span>', 1) AS text
    FROM standing_captures
    WHERE portal = 'a' AND page_no = 0
)
SELECT run_date, search_type, area,
    try_cast(regexp_extract(replace(text, ',', ''), '^[\t-\r\x{85}\p{Z}]*(\d{1,18})[\t-\r\x{85}\p{Z}]*$', 1) AS BIGINT)
        AS result_count,
    CASE WHEN result_count = 0 THEN 0 WHEN result_count < 24 THEN 24 WHEN result_count > 1008 THEN 1008
        ELSE result_count // 24 * 24 END::INT AS last_offset
FROM shown
