WITH wanted AS (
    SELECT unnest((SELECT list(DISTINCT run_date) FROM search_pages)) AS run_date, * FROM search_frontier
    UNION
    SELECT run_date, portal, search_type, area, page_no, url
    FROM portal_a_page_plan JOIN area_lists USING (area)
    WHERE portal = 'a'
    UNION
    SELECT run_date, portal, search_type, area, pages.page_no + 1, url[:-2] || (pages.page_no + 1)
    FROM portal_b_pages_until_empty AS pages JOIN search_frontier USING (search_type, area)
    WHERE portal = 'b'
)
SELECT wanted.*, coalesce(status, 'NotFetched') AS reason
FROM wanted
LEFT JOIN standing_captures USING (run_date, portal, search_type, area, page_no)
WHERE reason != 'ok'
