SELECT *
FROM valid_listings
WHERE listing_source = 'b' AND capture_id IN (SELECT capture_id FROM portal_b_pages_until_empty WHERE area = 'capital')
