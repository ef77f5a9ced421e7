WITH fetches AS (
    SELECT capture_id, url, fetched_at, description,
        entry ->> '$.price' AS price, entry ->> '$."property-title"' AS title
    FROM captured_entries
    JOIN portal_c_descriptions USING (capture_id)
    WHERE page_kind = 'detail'
)
SELECT capture_id, lag(capture_id) OVER history AS previous_capture_id, url,
    price IS DISTINCT FROM lag(price) OVER history AS price_changed,
    description IS DISTINCT FROM lag(description) OVER history AS description_changed,
    title IS DISTINCT FROM lag(title) OVER history AS title_changed
FROM fetches
WINDOW history AS (PARTITION BY url ORDER BY fetched_at, capture_id)
QUALIFY previous_capture_id IS NOT NULL AND (price_changed OR description_changed OR title_changed)
