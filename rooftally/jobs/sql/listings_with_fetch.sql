SELECT listings.*, captures.url, captures.fetched_at, captures.area
FROM listings_unified AS listings
JOIN distinct_captures AS captures
    ON captures.capture_id = listings.capture_id AND (page_kind = 'detail') = (listing_source = 'c')
