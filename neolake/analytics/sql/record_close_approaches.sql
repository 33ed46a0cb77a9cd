WITH days AS (
    SELECT lower(trim(orbiting_body, ' ')) AS body, day, min(miss_distance_km) AS distance,
           first(id ORDER BY miss_distance_km, id) AS id
    FROM {{clean_daily}}
    WHERE day IS NOT NULL AND orbiting_body IS NOT NULL AND miss_distance_km > 0
    GROUP BY ALL
)
SELECT body AS orbiting_body, day AS approach_day, distance AS miss_distance_km, id,
       lag(distance) OVER (PARTITION BY body ORDER BY day) AS previous_record_km
FROM days d
WHERE NOT EXISTS (FROM days e WHERE e.body = d.body AND e.day < d.day AND e.distance <= d.distance)
