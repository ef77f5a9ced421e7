SELECT *, (epoch_us(detail_at) - epoch_us(linked_at)) / 1e6 AS wait_seconds
FROM (SELECT run_date, url, min(fetched_at) AS linked_at FROM announced_links GROUP BY ALL)
LEFT JOIN (SELECT run_date, url, min(fetched_at) AS detail_at FROM detail_pages WHERE body IS NOT NULL GROUP BY ALL)
    USING (run_date, url)
