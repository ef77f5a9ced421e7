-- delivered_rows are the archive's rows, each with the batch_id, from 0, in which it arrived.
WITH batches AS (
    SELECT DISTINCT batch_id FROM delivered_rows
), seen AS (
    SELECT batches.batch_id, listing_source, property_id, run_date, price, price_currency, rent_freq
    FROM delivered_rows JOIN batches ON delivered_rows.batch_id <= batches.batch_id
    WHERE property_id IS NOT NULL
    QUALIFY row_id = max(row_id) OVER (PARTITION BY batches.batch_id, listing_source, property_id, run_date)
), standing AS (
    SELECT batch_id, listing_source, property_id, run_date, price, min(price) OVER (
        PARTITION BY batch_id, listing_source, property_id, price_currency, rent_freq ORDER BY run_date
        ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS previous_low
    FROM seen
    WHERE isfinite(price) AND price > 0
    QUALIFY 20 * price <= 19 * previous_low
), earlier AS (
    SELECT * REPLACE (batch_id + 1 AS batch_id) FROM standing WHERE batch_id + 1 IN (FROM batches)
)
SELECT listing_source, property_id, run_date,
    coalesce(standing.price, earlier.price) AS price,
    coalesce(standing.previous_low, earlier.previous_low) AS previous_low,
    CASE WHEN earlier.price IS NULL THEN 'raised' WHEN standing.price IS NULL THEN 'withdrawn' ELSE 'corrected' END
        AS change,
    batch_id
FROM standing FULL JOIN earlier USING (batch_id, listing_source, property_id, run_date)
WHERE standing.price IS DISTINCT FROM earlier.price OR standing.previous_low IS DISTINCT FROM earlier.previous_low
