SELECT day AS approach_day, count(*) AS n_rows, count(DISTINCT id) AS n_objects,
       count(DISTINCT id) FILTER (is_potentially_hazardous) AS n_hazardous,
       min(miss_distance_km) FILTER (miss_distance_km > 0) AS closest_miss_km,
       max(velocity_kph) FILTER (velocity_kph > 0) AS max_velocity_kph
FROM {{clean_daily}}
WHERE day IS NOT NULL
GROUP BY day
