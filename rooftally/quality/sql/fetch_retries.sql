WITH attempts AS (
    SELECT *, lead(capture_id) OVER in_order IS NOT NULL AS retried,
        arg_max(body IS NOT NULL, (fetched_at, capture_id)) OVER page AS recovered
    FROM distinct_captures
    WINDOW page AS (PARTITION BY run_date, portal, search_type, area, page_no, if(page_kind = 'detail', url, NULL)),
        in_order AS (page ORDER BY fetched_at, capture_id)
    QUALIFY body IS NULL AND count(*) FILTER (body IS NULL) OVER in_order = 1
)
SELECT portal, page_kind, fetch_error, count(*) AS n_pages,
    count(*) FILTER (retried) AS n_retried, count(*) FILTER (recovered) AS n_recovered
FROM attempts
GROUP BY ALL
