SELECT listing_source, property_id, row_id, price, price_currency, rent_freq, agent, first_seen, last_seen, n_rows
FROM current_rows
