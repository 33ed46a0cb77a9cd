WITH closest AS (
    SELECT CAST(year(day) AS INTEGER) AS year, id, first(day ORDER BY miss_distance_km, day) AS approach_day,
           min(miss_distance_km) AS miss_distance_km
    FROM {{clean_daily}}
    WHERE id IS NOT NULL AND day IS NOT NULL AND miss_distance_km > 0 AND lower(trim(orbiting_body, ' ')) = 'earth'
    GROUP BY ALL
)
SELECT year, CAST(row_number() OVER (PARTITION BY year ORDER BY miss_distance_km, id) AS INTEGER) AS place,
       id, approach_day, miss_distance_km
FROM closest
QUALIFY place <= 10
