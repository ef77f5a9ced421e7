SELECT run_date, portal, page_kind, error_class, count(*) AS n_faults, count(DISTINCT url) AS n_urls
FROM (FROM entry_faults UNION ALL SELECT page_kind, capture_id, status FROM page_status WHERE status != 'ok')
JOIN distinct_captures USING (page_kind, capture_id)
GROUP BY ALL
