SELECT row_id, amount, median(amount) OVER peers AS group_median, if(amount > group_median, 'high', 'low') AS direction
FROM listings_harmonised
WHERE district IS NOT NULL AND bedrooms IS NOT NULL AND amount IS NOT NULL
WINDOW peers AS (PARTITION BY district, deal, bedrooms)
QUALIFY count(*) OVER peers >= 5 AND amount NOT BETWEEN group_median / 3 AND group_median * 3
