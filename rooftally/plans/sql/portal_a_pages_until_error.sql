SELECT run_date, search_type, area, page_no, capture_id
FROM portal_a_page_plan
JOIN standing_captures USING (run_date, search_type, area, page_no)
WHERE portal = 'a'
QUALIFY bool_and(body IS NOT NULL) OVER (PARTITION BY run_date, search_type, area ORDER BY page_no)
