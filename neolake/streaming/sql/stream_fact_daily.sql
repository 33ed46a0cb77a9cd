SELECT day AS approach_day, count(*) AS n_entries, count(DISTINCT id) AS n_objects,
       count(DISTINCT id) FILTER (is_potentially_hazardous) AS n_hazardous,
       min(miss_distance_km) FILTER (miss_distance_km > 0 AND isfinite(miss_distance_km)) AS closest_miss_km,
       max(velocity_kph) FILTER (velocity_kph > 0 AND isfinite(velocity_kph)) AS max_velocity_kph
FROM {{sound_feed_entries}}
GROUP BY day
