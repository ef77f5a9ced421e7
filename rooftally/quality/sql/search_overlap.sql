WITH finds AS (SELECT *, count(*) OVER (PARTITION BY area) AS n FROM area_finds WHERE portal = 'a')
SELECT l.area AS left_area, r.area AS right_area, count(*) AS n_shared,
    count(*) / (any_value(l.n + r.n) - count(*)) AS jaccard
FROM finds AS l
JOIN finds AS r ON l.find = r.find AND l.area < r.area
GROUP BY ALL
