SELECT *
FROM announced_links
SEMI JOIN area_lists USING (portal, area)
WHERE capture_id IN (SELECT capture_id FROM standing_captures WHERE page_kind = 'search')
