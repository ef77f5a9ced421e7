WITH before AS (
    SELECT listing_source, property_id, home_id AS previous_home_id, if(home_id = row_id, home_id, NULL) AS held_id
    FROM home_clusters JOIN listings_harmonised USING (row_id)
), regrouped AS (
    WITH listing_archive AS (FROM grown_archive)
    FROM ({home_clusters})
), after AS (
    SELECT listing_source, property_id, previous_home_id, n_listings, home_id AS home,
        min(held_id) OVER (PARTITION BY home_id) AS inherited,
        count(previous_home_id) OVER (PARTITION BY home_id) > 0 AS is_known
    FROM regrouped JOIN grown_archive USING (row_id) LEFT JOIN before USING (listing_source, property_id)
)
SELECT listing_source, property_id,
    coalesce(inherited, dense_rank() OVER (PARTITION BY inherited ORDER BY home)
        + (SELECT greatest(max(held_id), 0) FROM before WHERE held_id < 1::BIGINT << 62)) AS home_id,
    previous_home_id, n_listings,
    CASE WHEN inherited = previous_home_id THEN 'kept' WHEN previous_home_id IS NOT NULL THEN 'moved'
        WHEN is_known THEN 'known_home' ELSE 'new_home' END AS change
FROM after
