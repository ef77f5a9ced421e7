SELECT 'search' AS page_kind, capture_id, error_class FROM search_entry_rejects
UNION ALL SELECT 'detail', capture_id, error_class FROM detail_rejects
