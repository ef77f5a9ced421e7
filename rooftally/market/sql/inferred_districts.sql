-- 0.01 degrees of latitude are 1,112 m.
WITH placed AS (SELECT *, floor(latitude * 100) AS strip FROM listings_harmonised), voters AS (
    SELECT one.row_id, other.district,
        round(2 * 6371000 * asin(least(1, sqrt(sin(radians(one.latitude - other.latitude) / 2) ^ 2
            + cos(radians(one.latitude)) * cos(radians(other.latitude))
            * sin(radians(one.longitude - other.longitude) / 2) ^ 2)))) AS distance_m,
        row_number() OVER (PARTITION BY one.row_id ORDER BY distance_m, other.row_id) AS place
    FROM (SELECT * EXCLUDE (strip), unnest([strip - 1, strip, strip + 1]) AS strip FROM placed) AS one
    JOIN placed AS other USING (strip)
    WHERE one.district IS NULL AND other.district IS NOT NULL AND distance_m <= 1000
    QUALIFY place <= 5
), winners AS (
    SELECT row_id, district AS winner, sum(count(*)) OVER (PARTITION BY row_id) AS n_voters, count(*) AS n_votes
    FROM voters
    GROUP BY row_id, district
    QUALIFY row_number() OVER (PARTITION BY row_id ORDER BY count(*) DESC, min(place)) = 1
)
SELECT row_id, winner AS district, coalesce(n_voters, 0)::INT AS n_voters, coalesce(n_votes, 0)::INT AS n_votes
FROM placed LEFT JOIN winners USING (row_id)
WHERE placed.district IS NULL
