-- arrivals has the capture_id and page_kind of every capture, with the batch_id in which it arrived.
WITH shown AS (
    SELECT run_date, url, batch_id FROM announced_links JOIN arrivals USING (capture_id) WHERE page_kind = 'search'
), fetched AS (
    SELECT run_date, url, batch_id FROM detail_pages JOIN arrivals USING (capture_id)
    WHERE page_kind = 'detail' AND body IS NOT NULL
), so_far AS (
    SELECT shown.run_date, batches.batch_id, count(DISTINCT shown.url) AS n_links, count(DISTINCT fetched.url) AS n_pages
    FROM (SELECT DISTINCT batch_id FROM arrivals) AS batches
    JOIN shown ON shown.batch_id <= batches.batch_id
    LEFT JOIN fetched
        ON fetched.run_date = shown.run_date AND fetched.url = shown.url AND fetched.batch_id <= batches.batch_id
    GROUP BY ALL
)
SELECT run_date, batch_id, n_links - lag(n_links, 1, 0) OVER run AS n_announced,
    n_pages - lag(n_pages, 1, 0) OVER run AS n_paired, n_links - n_pages AS n_outstanding
FROM so_far
WINDOW run AS (PARTITION BY run_date ORDER BY batch_id)
QUALIFY n_announced + n_paired > 0
