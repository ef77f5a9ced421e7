WITH objects AS (
    FROM captured_entries WHERE json_type(entry) = 'OBJECT' AND (portal != 'c' OR page_kind = 'detail')
), members AS (
    SELECT portal, run_date, entry, unnest(list_distinct(json_keys(entry))) AS json_key FROM objects
), counted AS (
    SELECT portal, run_date, json_key, n_entries, count(entry) AS n_present,
        count(*) FILTER (json_type(entry, '$."' || json_key || '"') = 'NULL') AS n_null
    FROM (SELECT portal, run_date, count(*) AS n_entries FROM objects GROUP BY ALL)
    JOIN (SELECT DISTINCT portal, json_key FROM members) USING (portal)
    LEFT JOIN members USING (portal, run_date, json_key)
    GROUP BY ALL
)
SELECT *, CASE sign(n_present) - lag(sign(n_present)) OVER (PARTITION BY portal, json_key ORDER BY run_date)
    WHEN 1 THEN 'appeared' WHEN -1 THEN 'vanished' END AS drift
FROM counted
