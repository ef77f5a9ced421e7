SELECT listing_source, capture_id, entry_no, property_id, transactionType, listing_url, firstVisibleDate, fetched_at
FROM listings_with_fetch
WHERE epoch_us(firstVisibleDate) <= epoch_us(fetched_at)
    AND epoch_us(firstVisibleDate + INTERVAL 24 HOURS) > epoch_us(fetched_at)
