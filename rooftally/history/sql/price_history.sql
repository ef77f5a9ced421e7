WITH flagged AS (
    SELECT *, (price, price_currency, rent_freq) IS DISTINCT FROM lag((price, price_currency, rent_freq))
        OVER (PARTITION BY listing_source, property_id ORDER BY run_date) AS is_change
    FROM daily_prices
), numbered AS (
    SELECT *, sum(is_change::INT) OVER (PARTITION BY listing_source, property_id ORDER BY run_date)::INT AS version
    FROM flagged
)
SELECT listing_source, property_id, version, price, price_currency, rent_freq, min(run_date) AS valid_from,
    lead(min(run_date)) OVER (PARTITION BY listing_source, property_id ORDER BY version) AS valid_to,
    count(*) AS n_runs
FROM numbered
GROUP BY listing_source, property_id, version, price, price_currency, rent_freq
