WITH gaps AS (
    SELECT id, day, CAST(lead(day) OVER (PARTITION BY id ORDER BY day) - day AS INTEGER) AS gap
    FROM {{newest_approaches}}
)
SELECT id, count(*) AS n_days, min(day) AS first_day, max(day) AS last_day, min(gap) AS min_gap_days,
       max(gap) AS max_gap_days, median(gap) AS median_gap_days, first(day ORDER BY gap DESC, day) AS longest_gap_start
FROM gaps
GROUP BY id
HAVING n_days > 1
