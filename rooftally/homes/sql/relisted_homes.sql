SELECT one.row_id AS row_id, other.row_id AS previous_row_id, (one.first_seen - other.last_seen)::INT AS gap_days
FROM close_listings
WHERE distance_m <= 50 AND one.listing_source = other.listing_source AND one.deal = other.deal
    AND one.bedrooms = other.bedrooms AND one.agent_name = other.agent_name AND gap_days BETWEEN 1 AND 60
QUALIFY row_number() OVER (PARTITION BY one.row_id ORDER BY other.last_seen DESC, other.row_id DESC) = 1
