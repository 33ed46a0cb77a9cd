SELECT * EXCLUDE (run_name, run_created_d, day, age) FROM {{newest_approaches}}
QUALIFY day = max(day) OVER (PARTITION BY id)
