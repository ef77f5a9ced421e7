WITH slots AS (
    SELECT portal, floor(epoch(fetched_at) / 600)::BIGINT AS slot, count(*) AS n, count(*) - count(body) AS failed
    FROM distinct_captures
    GROUP BY ALL
), runs AS (
    SELECT *, slot - row_number() OVER (PARTITION BY portal ORDER BY slot) AS run FROM slots WHERE failed >= n / 2
)
SELECT portal, to_timestamp(min(slot) * 600) AS outage_start, to_timestamp(max(slot) * 600 + 600) AS outage_end,
    sum(n)::BIGINT AS n_captures, sum(failed)::BIGINT AS n_failed
FROM runs
GROUP BY portal, run
