WITH delivered AS (
    SELECT run_date, search_type, area, coalesce(sum(n_entries), 0)::BIGINT AS n, bool_or(n_entries IS NULL) AS any_lost
    FROM portal_a_page_plan
    LEFT JOIN portal_a_pages_until_error USING (run_date, search_type, area, page_no)
    LEFT JOIN (FROM page_status WHERE portal = 'a') USING (capture_id)
    GROUP BY ALL
)
SELECT run_date, search_type, area, result_count, n AS n_entries,
    CASE WHEN result_count > 43 * 24 THEN 'page_limit' WHEN any_lost THEN 'pages_lost' ELSE 'pages_short' END AS cause
FROM portal_a_result_counts
JOIN delivered USING (run_date, search_type, area)
WHERE n < result_count
