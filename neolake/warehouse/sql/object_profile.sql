WITH seen AS (
    SELECT id, count(DISTINCT day) AS n_days, min(day) AS first_day, max(day) AS last_day,
           min(miss_distance_km) FILTER (miss_distance_km > 0) AS closest_miss_km,
           list(DISTINCT is_potentially_hazardous) AS flags
    FROM {{clean_daily}} WHERE id IS NOT NULL GROUP BY id
)
SELECT id, CASE WHEN c.id IS NULL THEN 'feed_only' WHEN seen.id IS NULL THEN 'catalog_only' ELSE 'both' END AS presence,
       name, absolute_magnitude_h, n_close_approaches, is_potentially_hazardous AS catalog_hazardous,
       coalesce(n_days, 0) AS n_days, first_day, last_day, closest_miss_km,
       list_contains(flags, NOT is_potentially_hazardous) IS TRUE AS flag_conflict
FROM {{newest_catalog_rows}} c FULL JOIN seen USING (id)
