WITH gaps AS (
    SELECT row_id, deal, round(10000 * ln(amount / median(amount) OVER (PARTITION BY district, deal, bedrooms))) AS gap
    FROM listings_harmonised
    WHERE district IS NOT NULL AND bedrooms IS NOT NULL AND amount IS NOT NULL
), taken_up AS (
    SELECT row_id, theme, true AS has_it
    FROM (SELECT DISTINCT row_id, unnest(regexp_extract_all(text, '\p{L}{3,}')) AS term FROM plain_descriptions)
    JOIN theme_terms USING (term)
    GROUP BY ALL
    HAVING count(*) >= 2
), sides AS (
    SELECT deal, theme, if(has_it, gap, NULL) AS with_it, if(has_it, NULL, gap) AS without_it
    FROM gaps
    ANTI JOIN price_outliers USING (row_id)
    CROSS JOIN (SELECT DISTINCT theme FROM theme_terms)
    LEFT JOIN taken_up USING (row_id, theme)
)
SELECT deal, theme, count(with_it) AS n_with, count(without_it) AS n_without,
    round(exp((avg(with_it) - avg(without_it)) / 10000) - 1, 6) AS premium,
    round((avg(with_it) - avg(without_it))
        / nullif(sqrt(var_samp(with_it) / n_with + var_samp(without_it) / n_without), 0), 3) AS z_score
FROM sides
GROUP BY deal, theme
HAVING n_with > 0
