WITH rows AS (
    SELECT id, velocity_kph, left(date, 4) AS y, (est_diameter_min + est_diameter_max) / 2 AS diameter,
           CASE WHEN (est_diameter_min > 0 AND est_diameter_max > 0) IS NOT TRUE THEN 'unknown'
                WHEN diameter < 25 THEN 'small' WHEN diameter < 140 THEN 'medium' WHEN diameter < 1000 THEN 'large'
                ELSE 'giant' END AS s,
           CASE is_potentially_hazardous WHEN true THEN 'yes' WHEN false THEN 'no' ELSE 'unknown' END AS h
    FROM {{clean_daily}} WHERE day IS NOT NULL
)
SELECT coalesce(y, 'all') AS year, coalesce(s, 'all') AS size_class, coalesce(h, 'all') AS hazard, count(*) AS n_rows,
       count(DISTINCT id) AS n_objects, avg(velocity_kph) FILTER (velocity_kph > 0) AS avg_velocity_kph
FROM rows
GROUP BY CUBE (y, s, h)
HAVING n_rows > 0
