WITH rows AS (
    SELECT *, false AS added FROM {{clean_daily}} WHERE day IS NOT NULL
    UNION ALL BY NAME
    SELECT *, CAST(date AS DATE) AS day, true AS added FROM {{daily_full_load}}
), catalogued AS (
    SELECT id FROM neo_catalog UNION SELECT id FROM {{sound_catalog_entries}}
)
SELECT day AS approach_day, count(*) AS n_rows, count(*) FILTER (added) AS rows_added,
       count(DISTINCT id) AS n_objects, count(DISTINCT id) FILTER (is_potentially_hazardous) AS n_hazardous,
       count(DISTINCT id) FILTER (id IN (FROM catalogued)) AS n_catalogued,
       min(miss_distance_km) FILTER (miss_distance_km > 0 AND isfinite(miss_distance_km)) AS closest_miss_km
FROM rows
GROUP BY day
