WITH checked AS (
    SELECT capture_id, url, too_short,
        [json_type(entry, '$.' || key) FOR key IN ['price', 'description', 'features', 'location', 'agent']] AS types,
        [coalesce(json_type(f, '$.feature'), 'absent') FOR f IN json_extract(entry, '$.features[*]')] AS feature_types,
        list_has_all(json_keys(entry), ['id', 'for-sale?', 'bedrooms', 'bathrooms', 'description', 'features',
            'humanised-property-type', 'price', 'display_address', 'location', 'agent', 'canonical-url',
            'commercial?', 'development-property?', 'student?', 'property-title'])
            AND (types[4] != 'OBJECT' OR list_has_all(json_keys(entry, '$.location'), ['lat', 'lon']))
            AND (types[5] != 'OBJECT' OR json_exists(entry, '$.agent.company_name')) AS is_complete
    FROM captured_entries
    LEFT JOIN portal_c_prices USING (capture_id)
    WHERE page_kind = 'detail'
)
SELECT capture_id, url, CASE
    WHEN NOT is_complete OR list_contains(feature_types, 'absent') THEN 'MissingKey'
    WHEN list_contains(types || feature_types, 'NULL') THEN 'NullValue'
    WHEN types != ['VARCHAR', 'VARCHAR', 'ARRAY', 'OBJECT', 'OBJECT']
        OR NOT list_has_all(['VARCHAR'], feature_types) THEN 'BadValue'
    WHEN too_short THEN 'ShortPrice' END AS error_class
FROM checked
WHERE error_class IS NOT NULL
