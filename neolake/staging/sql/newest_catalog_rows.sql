SELECT * FROM {{clean_catalog}} WHERE id IS NOT NULL QUALIFY age = min(age) OVER (PARTITION BY id)
