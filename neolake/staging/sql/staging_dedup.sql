SELECT * EXCLUDE (day, age), count(*) OVER (PARTITION BY id, date) AS n_copies
FROM {{clean_daily}}
QUALIFY age = min(age) OVER (PARTITION BY id, date)
