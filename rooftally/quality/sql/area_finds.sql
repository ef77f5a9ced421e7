SELECT 'a' AS portal, area, property_id AS find
FROM listings_with_fetch
WHERE listing_source = 'a' AND property_id IS NOT NULL
UNION SELECT 'c', area, url FROM links_in_planned_areas WHERE page_no = 0 AND n_entries > 1
