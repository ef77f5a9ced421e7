WITH rules(portal, required, typed) AS (VALUES
    ('a', ['id', 'transactionType', 'bedrooms', 'bathrooms', 'summary', 'propertySubType', 'featuredProperty',
        'price', 'price.amount', 'price.currencyCode', 'displayAddress', 'location', 'location.latitude',
        'location.longitude', 'customer', 'customer.brandTradingName', 'propertyUrl', 'firstVisibleDate',
        'commercial', 'development', 'residential', 'students', 'displaySize', 'propertyTypeFullDescription'],
        [['price', 'OBJECT'], ['price.amount', NULL], ['location', 'OBJECT'], ['customer', 'OBJECT']]),
    ('b', ['listingId', 'features', 'summaryDescription', 'propertyType', 'featuredType', 'price', 'address',
        'location', 'location.coordinates', 'location.coordinates.latitude', 'location.coordinates.longitude',
        'branch', 'branch.name', 'listingUris', 'listingUris.detail', 'publishedOn', 'title'],
        [['price', 'VARCHAR'], ['features', 'ARRAY'], ['location', 'OBJECT'], ['location.coordinates', 'OBJECT'],
        ['branch', 'OBJECT'], ['listingUris', 'OBJECT'], ['listingUris.detail', 'VARCHAR']])
), checked AS (
    SELECT *, required
        || if(portal = 'a' AND (entry ->> '$.transactionType') = 'rent', ['price.frequency'], []) AS needed
    FROM captured_entries
    JOIN rules USING (portal)
    JOIN first_visible_dates USING (capture_id, entry_no)
)
SELECT capture_id, entry_no, portal, CASE
    WHEN json_type(entry) IS DISTINCT FROM 'OBJECT' OR len([
        path FOR path IN needed IF NOT json_exists(entry, '$.' || path)
            AND json_type(entry, regexp_replace('$.' || path, '\.\w+$', '')) = 'OBJECT']) > 0 THEN 'MissingKey'
    WHEN len([1 FOR rule IN typed IF json_type(entry, '$.' || rule[1]) = 'NULL']) > 0 THEN 'NullValue'
    WHEN len([1 FOR rule IN typed IF json_type(entry, '$.' || rule[1]) != rule[2]]) > 0 OR NOT is_valid
        OR (portal = 'a' AND isfinite(try_cast(entry ->> '$.price.amount' AS DOUBLE)) IS NOT TRUE) THEN 'BadValue'
    END AS error_class
FROM checked
WHERE error_class IS NOT NULL
