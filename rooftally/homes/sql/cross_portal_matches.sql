SELECT one.row_id AS left_row_id, other.row_id AS right_row_id, distance_m
FROM close_listings
WHERE distance_m <= 50 AND one.row_id < other.row_id AND one.listing_source != other.listing_source
    AND one.deal = other.deal AND one.bedrooms = other.bedrooms
    AND abs(one.amount - other.amount) <= greatest(one.amount, other.amount) / 20
