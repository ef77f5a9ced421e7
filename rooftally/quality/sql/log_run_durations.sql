WITH timings AS (
    SELECT log_date, split(message, ' ') AS words, try_cast(words[3] AS DOUBLE) * if(words[4] = 'minutes', 60, 1) AS s
    FROM log_records
    WHERE regexp_full_match(message, '[^ ]+ took \d+(\.\d+)? (seconds|minutes) to run\.')
)
SELECT log_date, words[1] AS job, count(*) AS n_runs, avg(s) AS mean_seconds, max(s) AS max_seconds
FROM timings
GROUP BY ALL
