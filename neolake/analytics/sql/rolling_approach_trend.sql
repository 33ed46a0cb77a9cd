WITH reached AS (
    SELECT *, CAST(unnest(range(30)) AS INTEGER) AS days_ago FROM {{clean_daily}} WHERE id IS NOT NULL
)
SELECT c.day AS approach_day,
       count(DISTINCT id) FILTER (days_ago < 1) AS objects_1d,
       count(DISTINCT id) FILTER (days_ago < 7) AS objects_7d,
       count(DISTINCT id) AS objects_30d,
       count(DISTINCT id) FILTER (is_potentially_hazardous) AS hazardous_30d,
       min(miss_distance_km) FILTER (miss_distance_km > 0) AS closest_30d_km
FROM {{history_days}} c LEFT JOIN reached r ON c.day = r.day + days_ago
GROUP BY c.day
