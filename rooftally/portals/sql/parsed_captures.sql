WITH found AS (
    SELECT *, regexp_extract(body, CASE portal
        WHEN 'a' THEN 'window\.jsonModel = (\{.+\})'
        WHEN 'b' THEN '<script id="__NEXT_DATA__" type="application/json">(\{.+?\})</script>'
        ELSE '__OTM__\.jsonData = (\{.+\})' END, 1) AS payload
    FROM distinct_captures
), valid AS (
    SELECT *, CASE WHEN json_valid(payload) THEN payload END AS doc FROM found
), listed AS (
    SELECT *, CASE
        WHEN page_kind = 'detail' THEN ('[' || doc || ']')::JSON
        WHEN portal = 'b' THEN json_extract(doc, '$.props.pageProps.regularListingsFormatted')
        ELSE json_extract(doc, '$.properties') END AS entry_list
    FROM valid
)
SELECT * EXCLUDE (payload, doc),
    CASE WHEN body IS NULL THEN 'FetchError' WHEN payload = '' THEN 'NoPayload'
        WHEN json_type(entry_list) = 'ARRAY' THEN 'ok' ELSE 'BadJson' END AS status,
    CASE WHEN json_type(entry_list) = 'ARRAY' THEN json_array_length(entry_list)::INT END AS n_entries
FROM listed
