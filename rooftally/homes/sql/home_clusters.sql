WITH RECURSIVE links(one, other) AS (
    SELECT left_row_id, right_row_id FROM cross_portal_matches
    UNION SELECT row_id, previous_row_id FROM relisted_homes
), edges AS (
    FROM links UNION SELECT other, one FROM links
), reached(row_id, origin) AS (
    SELECT row_id, row_id FROM listings_harmonised
    UNION SELECT other, origin FROM reached JOIN edges ON one = row_id WHERE origin < other
)
SELECT *, count(*) OVER (PARTITION BY home_id) AS n_listings
FROM (SELECT row_id, min(origin) AS home_id FROM reached GROUP BY ALL)
