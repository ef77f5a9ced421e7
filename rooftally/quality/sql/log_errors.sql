SELECT log_date, logger, coalesce(nullif(regexp_extract(message, '^[A-Za-z]+'), ''), 'Unknown') AS error_class,
    count(*) AS n_errors,
    count(DISTINCT split(message, ' ')[-1]) FILTER (split(message, ' ')[-1] LIKE 'https://%') AS n_urls
FROM log_records
WHERE level = 'ERROR'
GROUP BY ALL
