WITH announced AS (
    SELECT run_date, search_type, area, regexp_replace(
        regexp_extract_all(body, '(?s)<p\s[^>]*?data-testid="total-results"[^>]*>(.*?)</p>', 1)[1],
        '^[\t-\r\x{85}\p{Z}]+|[\t-\r\x{85}\p{Z}]+$', '', 'g') AS total_text,
        regexp_extract(replace(total_text, ',', ''), '\d+') AS digits
    FROM standing_captures
    WHERE portal = 'b' AND page_no = 1
), paged AS (
    SELECT run_date, search_type, area, sum(n_entries)::BIGINT AS n FROM portal_b_pages_until_empty GROUP BY ALL
)
SELECT run_date, search_type, area, total_text, if(len(digits) <= 18, try_cast(digits AS BIGINT), NULL) AS total,
    coalesce(n, 0) AS n_entries, total - n_entries AS shortfall
FROM announced
LEFT JOIN paged USING (run_date, search_type, area)
