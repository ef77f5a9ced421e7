SELECT run_date, portal, search_type, area, sum(n_captures)::BIGINT AS n_captures, count(*) AS n_pages,
    max(page_no) AS last_page_no, count(n_entries) AS n_ok, coalesce(sum(n_entries), 0)::BIGINT AS n_entries
FROM standing_captures
WHERE page_kind = 'search'
GROUP BY ALL
