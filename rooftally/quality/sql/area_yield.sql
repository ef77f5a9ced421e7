WITH finds AS (SELECT *, count(*) OVER (PARTITION BY portal, find) AS n_areas FROM area_finds)
SELECT portal, area,
    (SELECT count(*) FROM distinct_captures AS c WHERE c.portal = a.portal AND c.area = a.area) AS n_captures,
    (SELECT count(*) FROM finds AS f WHERE f.portal = a.portal AND f.area = a.area) AS n_found,
    (SELECT count(*) FROM finds AS f WHERE f.portal = a.portal AND f.area = a.area AND n_areas = 1) AS n_exclusive
FROM area_lists AS a
WHERE portal != 'b'
