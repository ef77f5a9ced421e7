SELECT portal, page_kind, date_trunc('hour', make_timestamp(epoch_us(fetched_at))) AS hour_start,
    count(*) AS n_captures, count(*) FILTER (status = 'FetchError') AS n_failed,
    count(*) FILTER (status IN ('NoPayload', 'BadJson')) AS n_unreadable, avg((status != 'ok')::INT) AS bad_share
FROM parsed_captures
GROUP BY ALL
