-- Without the number of files, which depends on the size of the cluster and of the data.
SELECT coalesce(strftime(day, '%Y-%m'), 'invalid') AS month, count(*) AS n_rows,
       count(DISTINCT (id, date)) AS n_keys, count(DISTINCT run_id) AS n_runs
FROM {{clean_daily}}
GROUP BY month
