WITH counted AS (
    SELECT run_date, portal, count(*) AS n_captures, count(*) FILTER (status != 'ok') AS n_unreadable,
        coalesce(sum(n_entries), 0)::BIGINT AS n_entries, coalesce(sum(rejected), 0)::BIGINT AS n_rejected,
        coalesce(sum(listed), 0)::BIGINT AS n_listed
    FROM parsed_captures
    LEFT JOIN (SELECT page_kind, capture_id, count(*) AS rejected FROM entry_faults GROUP BY ALL)
        USING (page_kind, capture_id)
    LEFT JOIN (SELECT listing_source AS portal, capture_id, count(*) AS listed FROM listings_unified GROUP BY ALL)
        USING (portal, capture_id)
    WHERE portal != 'c' OR page_kind = 'detail'
    GROUP BY ALL
)
SELECT *, n_entries - n_rejected - n_listed AS n_unused FROM counted
