SELECT * EXCLUDE (url, fetched_at, area)
FROM listings_with_fetch
QUALIFY property_id IS NULL OR 1 = row_number() OVER (
    PARTITION BY run_date, listing_source, property_id ORDER BY fetched_at DESC, url, capture_id DESC, entry_no)
