SELECT cells_per_degree, floor(latitude * cells_per_degree)::INT AS cell_y,
    floor(longitude * cells_per_degree)::INT AS cell_x, deal, count(*) AS n_listings, median(amount) AS median_amount
FROM (SELECT *, unnest([8, 64, 512]) AS cells_per_degree FROM listings_harmonised)
WHERE deal IS NOT NULL AND latitude IS NOT NULL
GROUP BY ALL
