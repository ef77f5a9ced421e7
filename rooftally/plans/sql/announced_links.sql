SELECT capture_id, run_date, portal, area, page_no, n_entries, fetched_at,
    'https://www.portal-c.example' || (entry ->> '$."property-link"') AS url
FROM captured_entries
WHERE portal = 'c' AND page_kind = 'search' AND json_type(entry, '$."property-link"') = 'VARCHAR'
