WITH RECURSIVE neighbours AS (
    SELECT one.row_id AS row_id, other.row_id AS neighbour FROM close_listings
), points AS (
    SELECT row_id, count(*) >= 20 AS is_core FROM neighbours GROUP BY ALL
), from_cores AS (
    SELECT row_id, neighbour FROM neighbours JOIN points USING (row_id) WHERE is_core
), reached(row_id, origin) AS (
    SELECT row_id, row_id FROM points WHERE is_core
    UNION SELECT neighbour, origin FROM reached JOIN from_cores USING (row_id)
)
SELECT row_id, CASE WHEN is_core THEN 'core' WHEN count(origin) > 0 THEN 'border' ELSE 'noise' END AS point_kind,
    min(origin) AS hotspot_id
FROM points
LEFT JOIN reached USING (row_id)
GROUP BY row_id, is_core
