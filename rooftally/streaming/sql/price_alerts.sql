SELECT listing_source, property_id, run_date, price, min(price) OVER (
    PARTITION BY listing_source, property_id, price_currency, rent_freq ORDER BY run_date
    ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS previous_low
FROM daily_prices
WHERE isfinite(price) AND price > 0
QUALIFY 20 * price <= 19 * previous_low
