SELECT page_kind, capture_id, run_date, portal, url, fetched_at, body IS NULL AS failed, n_captures
FROM standing_captures
