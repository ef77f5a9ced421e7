WITH fetches AS (
    SELECT *, epoch_us(fetched_at)
        - lag(epoch_us(fetched_at)) OVER (PARTITION BY portal, area ORDER BY fetched_at) > 1800e6 AS after_pause
    FROM distinct_captures
    WHERE page_kind = 'search'
), numbered AS (
    SELECT *, count(*) FILTER (after_pause) OVER (PARTITION BY portal, area ORDER BY fetched_at) AS visit FROM fetches
)
SELECT portal, area, min(fetched_at) AS session_start, max(fetched_at) AS session_end,
    count(*) AS n_captures, count(*) - count(body) AS n_failed
FROM numbered
GROUP BY portal, area, visit
