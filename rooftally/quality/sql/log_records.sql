WITH lines AS (
    SELECT DISTINCT line_id, regexp_extract(log_line,
        '(?s)^(\d{4}-\d\d-\d\d \d\d:\d\d:\d\d),\d{3} - ([^ ]+) - ([^ ]+) - (.*)$',
        ['stamp', 'logger', 'level', 'message']) AS parts
    FROM crawl_log
)
SELECT parts.*, try_strptime(parts.stamp, '%Y-%m-%d %H:%M:%S')::DATE AS log_date FROM lines WHERE log_date IS NOT NULL
