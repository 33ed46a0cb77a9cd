SELECT * FROM {{clean_daily}}
WHERE id IS NOT NULL AND day IS NOT NULL
QUALIFY age = min(age) OVER (PARTITION BY id, date)
