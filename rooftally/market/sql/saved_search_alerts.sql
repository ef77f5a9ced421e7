WITH measured AS (
    SELECT search_id, listing_source, property_id, run_date, amount, radius_m, listing_url,
        floor(0.5 + 2 * 6371000 * asin(sqrt(least(1,
            pow(sin(radians(offer.latitude - wish.latitude) / 2), 2)
            + cos(radians(offer.latitude)) * cos(radians(wish.latitude))
                * pow(sin(radians(offer.longitude - wish.longitude) / 2), 2)
        ))))::INT AS distance_m
    FROM captured_offers AS offer JOIN saved_searches AS wish USING (deal)
    WHERE abs(offer.latitude - wish.latitude) * 111000 <= radius_m + 1.0
        AND bedrooms >= coalesce(min_bedrooms, bedrooms)
        AND amount BETWEEN coalesce(min_amount, amount) AND coalesce(max_amount, amount)
        AND abs(wish.latitude) <= 90 AND abs(wish.longitude) <= 180 AND (wish.latitude != 0 OR wish.longitude != 0)
)
SELECT search_id, listing_source, property_id, run_date, amount, distance_m, listing_url
FROM measured
WHERE distance_m <= radius_m AND search_id IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY search_id, listing_source, property_id ORDER BY run_date, distance_m) = 1
