SELECT *, count(*) OVER page AS n_captures
FROM parsed_captures
WINDOW page AS (PARTITION BY run_date, portal, search_type, area, page_no, if(page_kind = 'detail', url, NULL))
QUALIFY row_number() OVER (page ORDER BY fetched_at DESC, capture_id DESC) = 1
