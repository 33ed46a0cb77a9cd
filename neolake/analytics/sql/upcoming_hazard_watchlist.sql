SELECT id, name, est_diameter_max, min(day) AS next_approach_day, count(DISTINCT day) AS n_future_days,
       (SELECT min(miss_distance_km) FROM {{clean_daily}} d
        WHERE d.id = e.id AND miss_distance_km > 0 AND lower(trim(d.orbiting_body, ' ')) = 'earth') AS closest_past_km
FROM {{current_catalog_entries}} e JOIN {{listed_approaches}} USING (id)
WHERE is_potentially_hazardous AND day > DATE '2025-06-24' AND lower(trim(orbiting_body, ' ')) = 'earth'
GROUP BY id, name, est_diameter_max
