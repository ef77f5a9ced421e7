WITH RECURSIVE edges AS (
    SELECT left_area AS one, right_area AS other FROM search_overlap
    UNION SELECT right_area, left_area FROM search_overlap
), reached(area, origin) AS (
    SELECT area, area FROM area_lists WHERE portal = 'a'
    UNION SELECT other, origin FROM reached JOIN edges ON one = area WHERE origin < other
)
SELECT *, count(*) OVER (PARTITION BY group_area) AS n_areas
FROM (SELECT area, min(origin) AS group_area FROM reached GROUP BY ALL)
