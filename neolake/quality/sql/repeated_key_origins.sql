WITH repeats AS (
    SELECT id, date, count(*) AS n_rows, count(DISTINCT run_id) AS n_runs,
           first(run_id ORDER BY run_created_d, run_id) AS first_run_id, max(run_created_d) AS last_loaded_ts
    FROM neo_daily
    GROUP BY id, date
    HAVING n_rows > 1
)
SELECT repeats.*,
       CASE WHEN n_runs = 1 THEN 'same_run' WHEN run_end_ts IS NULL THEN 'open_run'
            ELSE if(last_loaded_ts < run_end_ts, 'overlap', 'reloaded') END AS cause
FROM repeats LEFT JOIN run_ledger ON run_id = first_run_id
