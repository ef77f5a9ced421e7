SELECT link.run_date, link.url, coalesce(error_class, status, 'NotFetched') AS reason
FROM portal_c_links AS link
LEFT JOIN (FROM standing_captures WHERE page_kind = 'detail') USING (run_date, url)
LEFT JOIN detail_rejects USING (capture_id)
WHERE reason != 'ok'
