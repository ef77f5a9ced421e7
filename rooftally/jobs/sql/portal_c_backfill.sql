SELECT link.run_date, link.url, cause, capture_id,
    coalesce(error_class, if(status = 'ok', 'recovered', status), 'NotFetched') AS outcome,
    status IS DISTINCT FROM 'ok' AS to_fetch,
    listing.* EXCLUDE (run_date, capture_id, entry_no)
FROM portal_c_lost_links AS link
LEFT JOIN (FROM standing_captures WHERE page_kind = 'detail') USING (run_date, url)
LEFT JOIN detail_rejects USING (capture_id)
LEFT JOIN (FROM valid_listings WHERE listing_source = 'c') AS listing USING (capture_id)
