SELECT * EXCLUDE (run_date, capture_id, entry_no) REPLACE (
    nullif(property_id, '') AS property_id, nullif(transactionType, '') AS transactionType,
    nullif(description, '') AS description, nullif(propertySubType, '') AS propertySubType,
    nullif(price_currency, '') AS price_currency, nullif(rent_freq, '') AS rent_freq,
    nullif(displayAddress, '') AS displayAddress, nullif(agent, '') AS agent, nullif(listing_url, '') AS listing_url,
    nullif(displaySize, '') AS displaySize, nullif(short_desc, '') AS short_desc)
FROM listings_unified
