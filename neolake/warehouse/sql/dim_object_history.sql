WITH days AS (
    SELECT *, row_number() OVER (PARTITION BY id ORDER BY day) - row_number() OVER (
               PARTITION BY id, name, est_diameter_min, est_diameter_max, is_potentially_hazardous ORDER BY day
           ) AS island
    FROM {{newest_approaches}}
)
SELECT id, CAST(row_number() OVER versions AS INTEGER) AS version_no,
       name, est_diameter_min, est_diameter_max, is_potentially_hazardous,
       min(day) AS valid_from, lead(min(day)) OVER versions AS valid_to, count(*) AS n_days
FROM days
GROUP BY id, name, est_diameter_min, est_diameter_max, is_potentially_hazardous, island
WINDOW versions AS (PARTITION BY id ORDER BY min(day))
