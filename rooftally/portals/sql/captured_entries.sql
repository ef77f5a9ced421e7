SELECT * EXCLUDE (body, entry_list),
    unnest(json_extract(entry_list, '$[*]')) AS entry, unnest(range(n_entries))::INT AS entry_no
FROM parsed_captures
WHERE status = 'ok'
