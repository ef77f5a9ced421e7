SELECT run_date, search_type, area, page_no, capture_id, n_entries
FROM standing_captures
WHERE portal = 'b' AND page_no >= 1 AND status = 'ok'
QUALIFY bool_and(n_entries > 0) OVER (PARTITION BY run_date, search_type, area ORDER BY page_no)
