SELECT district, deal, bedrooms, count(*) AS n_listings,
    quantile_cont(amount, 0.25) AS p25, quantile_cont(amount, 0.5) AS p50, quantile_cont(amount, 0.75) AS p75
FROM listings_harmonised
WHERE district IS NOT NULL AND amount IS NOT NULL
GROUP BY ALL
