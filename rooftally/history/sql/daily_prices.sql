SELECT listing_source, property_id, run_date, price, price_currency, rent_freq
FROM listing_archive
WHERE property_id IS NOT NULL
QUALIFY row_id = max(row_id) OVER (PARTITION BY listing_source, property_id, run_date)
