SELECT lower(pincode) AS area, count(*) AS n_sheet_rows
FROM search_areas
ANTI JOIN area_exclusions USING (pincode)
WHERE pincode IS NOT NULL
GROUP BY ALL
