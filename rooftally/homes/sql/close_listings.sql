-- All ordered pairs of listings up to 100 m apart; 0.001 degrees of latitude are 111 m.
WITH placed AS (SELECT *, floor(latitude * 1000) AS strip FROM listings_harmonised WHERE latitude IS NOT NULL)
SELECT one, other, round(2 * 6371000 * asin(least(1, sqrt(sin(radians(one.latitude - other.latitude) / 2) ^ 2
    + cos(radians(one.latitude)) * cos(radians(other.latitude))
    * sin(radians(one.longitude - other.longitude) / 2) ^ 2))))::INT AS distance_m
FROM (SELECT placed AS one, unnest([strip - 1, strip, strip + 1]) AS strip FROM placed)
JOIN (SELECT placed AS other, strip FROM placed) USING (strip)
WHERE distance_m <= 100
