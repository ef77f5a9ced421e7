SELECT *
FROM valid_listings
WHERE listing_source = 'c' AND capture_id IN (
    SELECT capture_id FROM standing_captures JOIN portal_c_links USING (run_date, url) WHERE page_kind = 'detail')
