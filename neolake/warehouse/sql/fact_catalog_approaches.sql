SELECT id, day AS approach_day, orbiting_body, day > DATE '2025-06-24' AS is_future,
       CAST(day - lag(day) OVER (PARTITION BY id, orbiting_body ORDER BY day) AS INTEGER) AS days_since_previous
FROM {{listed_approaches}}
