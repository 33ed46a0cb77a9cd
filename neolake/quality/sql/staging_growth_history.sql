WITH rows AS (SELECT *, strftime(run_created_d, '%Y-%m') AS load_month FROM {{clean_daily}}),
months AS (
    SELECT load_month, count(*) AS rows_added, avg(CAST(run_created_d AS DATE) - day) AS avg_lag_days
    FROM rows GROUP BY load_month
)
SELECT m.load_month, rows_added, count(*) AS total_rows, count(DISTINCT (id, date)) AS total_keys,
       count(DISTINCT id) AS total_objects, avg_lag_days
FROM months m JOIN rows r ON r.load_month <= m.load_month
GROUP BY ALL
