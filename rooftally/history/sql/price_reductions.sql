SELECT listing_source, property_id, later.valid_from AS cut_date, earlier.price AS old_price, later.price AS new_price,
    (old_price - new_price) / old_price AS cut_share, (later.valid_from - earlier.valid_from)::INT AS days_before
FROM price_history AS later
JOIN price_history AS earlier USING (listing_source, property_id)
WHERE later.version = earlier.version + 1 AND later.price > 0 AND later.price < earlier.price
    AND isfinite(earlier.price) AND later.price_currency IS NOT DISTINCT FROM earlier.price_currency
    AND later.rent_freq IS NOT DISTINCT FROM earlier.rent_freq
