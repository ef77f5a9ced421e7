SELECT *
FROM valid_listings
WHERE listing_source = 'a'
    AND capture_id IN (SELECT capture_id FROM portal_a_pages_until_error JOIN search_areas ON area = outcode)
