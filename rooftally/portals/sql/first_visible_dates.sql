WITH texts AS (
    SELECT capture_id, entry_no,
        if(portal = 'a', entry ->> '$.firstVisibleDate', entry ->> '$.publishedOn') AS date_text
    FROM captured_entries
    WHERE portal IN ('a', 'b')
)
SELECT *, CASE
    WHEN regexp_full_match(date_text, '\d{4}-\d\d-\d\d([T ]([01]\d|2[0-3]):\d\d:\d\d(\.\d+)?)?')
        THEN try_cast(date_text AS TIMESTAMP)
    WHEN regexp_full_match(date_text, '\d{4}-\d\d-\d\d[T ]([01]\d|2[0-3]):\d\d:\d\d(\.\d+)?(Z|[+-]\d\d:\d\d)')
        THEN make_timestamp(epoch_us(try_cast(date_text AS TIMESTAMPTZ)))
    WHEN regexp_full_match(date_text, '\d\d?(st|nd|rd|th) [A-Z][a-z]{2} \d{4}')
        THEN try_strptime(regexp_replace(date_text, '^(\d+)..', '\1'), '%d %b %Y')
    END AS first_visible,
    coalesce(date_text, '') = '' OR first_visible IS NOT NULL AS is_valid
FROM texts
