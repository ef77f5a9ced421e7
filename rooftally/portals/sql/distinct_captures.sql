SELECT 'search' AS page_kind, * FROM search_pages
UNION BY NAME
SELECT 'detail' AS page_kind, 'c' AS portal, * FROM detail_pages
