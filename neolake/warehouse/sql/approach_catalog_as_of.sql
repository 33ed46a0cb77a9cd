WITH known AS (SELECT * FROM {{clean_catalog}} QUALIFY age = min(age) OVER (PARTITION BY id, run_created_d))
SELECT d.id, d.date, d.run_created_d, c.run_id AS catalog_run_id, c.run_created_d AS catalog_loaded_ts,
       c.absolute_magnitude_h, c.n_close_approaches
FROM neo_daily d ASOF LEFT JOIN known c ON c.id = d.id AND c.run_created_d <= d.run_created_d
