SELECT district, bedrooms, sales.n_listings AS n_sale, rents.n_listings AS n_rent,
    sales.p50 AS median_price, rents.p50 AS median_rent, 12 * median_rent / median_price AS gross_yield
FROM district_price_stats AS sales
JOIN district_price_stats AS rents USING (district, bedrooms)
WHERE sales.deal = 'sale' AND rents.deal = 'rent'
