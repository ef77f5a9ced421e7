WITH search_entries AS (
    SELECT *
    FROM captured_entries
    JOIN first_visible_dates USING (capture_id, entry_no)
    ANTI JOIN search_entry_rejects USING (capture_id, entry_no)
)
SELECT entry ->> '$.id' AS property_id,
    entry ->> '$.transactionType' AS transactionType,
    try_cast(regexp_extract(entry ->> '$.bedrooms', '^-?\d+(\.0)?$') AS INT) AS bedrooms,
    try_cast(regexp_extract(entry ->> '$.bathrooms', '^-?\d+(\.0)?$') AS INT) AS bathrooms,
    entry ->> '$.summary' AS description,
    entry ->> '$.propertySubType' AS propertySubType,
    try_cast((entry -> '$.featuredProperty')::VARCHAR AS BOOLEAN) AS featuredProperty,
    try_cast(entry ->> '$.price.amount' AS DOUBLE) AS price,
    entry ->> '$.price.currencyCode' AS price_currency,
    if(transactionType = 'rent', entry ->> '$.price.frequency', NULL) AS rent_freq,
    entry ->> '$.displayAddress' AS displayAddress,
    try_cast(entry ->> '$.location.latitude' AS DOUBLE) AS latitude,
    try_cast(entry ->> '$.location.longitude' AS DOUBLE) AS longitude,
    entry ->> '$.customer.brandTradingName' AS agent,
    'https://www.portal-a.example' || (entry ->> '$.propertyUrl') AS listing_url,
    portal AS listing_source,
    first_visible AS firstVisibleDate,
    try_cast((entry -> '$.commercial')::VARCHAR AS BOOLEAN) AS commercial,
    try_cast((entry -> '$.development')::VARCHAR AS BOOLEAN) AS development,
    try_cast((entry -> '$.residential')::VARCHAR AS BOOLEAN) AS residential,
    try_cast((entry -> '$.students')::VARCHAR AS BOOLEAN) AS students,
    entry ->> '$.displaySize' AS displaySize,
    entry ->> '$.propertyTypeFullDescription' AS short_desc,
    run_date, capture_id, entry_no
FROM search_entries
WHERE portal = 'a'
UNION ALL BY NAME
SELECT entry ->> '$.listingId' AS property_id,
    if(search_type = 'sale', 'buy', 'rent') AS transactionType,
    bedrooms, bathrooms,
    entry ->> '$.summaryDescription' AS description,
    entry ->> '$.propertyType' AS propertySubType,
    json_type(entry, '$.featuredType') != 'NULL' AS featuredProperty,
    price, price_currency, rent_freq,
    entry ->> '$.address' AS displayAddress,
    try_cast(entry ->> '$.location.coordinates.latitude' AS DOUBLE) AS latitude,
    try_cast(entry ->> '$.location.coordinates.longitude' AS DOUBLE) AS longitude,
    entry ->> '$.branch.name' AS agent,
    'https://www.portal-b.example/' || (entry ->> '$.listingUris.detail') AS listing_url,
    portal AS listing_source,
    first_visible AS firstVisibleDate,
    entry ->> '$.title' AS short_desc,
    run_date, capture_id, entry_no
FROM search_entries
JOIN portal_b_prices USING (capture_id, entry_no)
JOIN portal_b_rooms USING (capture_id, entry_no)
WHERE portal = 'b'
UNION ALL BY NAME
SELECT entry ->> '$.id' AS property_id,
    if((entry -> '$."for-sale?"')::VARCHAR = 'true', 'buy', 'rent') AS transactionType,
    try_cast(regexp_extract(entry ->> '$.bedrooms', '^-?\d+(\.0)?$') AS INT) AS bedrooms,
    try_cast(regexp_extract(entry ->> '$.bathrooms', '^-?\d+(\.0)?$') AS INT) AS bathrooms,
    description,
    entry ->> '$."humanised-property-type"' AS propertySubType,
    price, price_currency, rent_freq,
    entry ->> '$.display_address' AS displayAddress,
    try_cast(entry ->> '$.location.lat' AS DOUBLE) AS latitude,
    try_cast(entry ->> '$.location.lon' AS DOUBLE) AS longitude,
    entry ->> '$.agent.company_name' AS agent,
    entry ->> '$."canonical-url"' AS listing_url,
    portal AS listing_source,
    date_trunc('day', make_timestamp(epoch_us(fetched_at)))::TIMESTAMP AS firstVisibleDate,
    try_cast((entry -> '$."commercial?"')::VARCHAR AS BOOLEAN) AS commercial,
    try_cast((entry -> '$."development-property?"')::VARCHAR AS BOOLEAN) AS development,
    try_cast((entry -> '$."student?"')::VARCHAR AS BOOLEAN) AS students,
    entry ->> '$."minimum-area"' AS displaySize,
    entry ->> '$."property-title"' AS short_desc,
    run_date, capture_id, entry_no
FROM captured_entries
JOIN portal_c_descriptions USING (capture_id)
JOIN portal_c_prices USING (capture_id)
WHERE page_kind = 'detail'
