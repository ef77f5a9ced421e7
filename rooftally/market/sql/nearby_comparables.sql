-- 0.01 degrees of latitude are 1,112 m.
WITH placed AS (SELECT *, floor(latitude * 100) AS strip FROM listings_harmonised WHERE amount IS NOT NULL), pairs AS (
    SELECT one.row_id, other.row_id AS comparable_row_id,
        round(2 * 6371000 * asin(least(1, sqrt(sin(radians(one.latitude - other.latitude) / 2) ^ 2
            + cos(radians(one.latitude)) * cos(radians(other.latitude))
            * sin(radians(one.longitude - other.longitude) / 2) ^ 2))))::INT AS distance_m,
        one.amount / other.amount AS amount_ratio
    FROM (SELECT * EXCLUDE (strip), unnest([strip - 1, strip, strip + 1]) AS strip FROM placed) AS one
    JOIN placed AS other USING (listing_source, deal, bedrooms, strip)
    WHERE one.row_id != other.row_id AND distance_m <= 1000
)
SELECT row_id, row_number() OVER (PARTITION BY row_id ORDER BY distance_m, comparable_row_id)::INT AS comparable_rank,
    comparable_row_id, distance_m, amount_ratio
FROM pairs
QUALIFY comparable_rank <= 5
