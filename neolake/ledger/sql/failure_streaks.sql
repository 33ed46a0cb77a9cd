WITH runs AS (
    SELECT *, row_number() OVER (PARTITION BY run_name ORDER BY run_start_ts, run_id) AS place,
           place - row_number() OVER (PARTITION BY run_name, run_status ORDER BY run_start_ts, run_id) AS island
    FROM run_ledger WHERE run_status IN ('SUCCESS', 'FAILED')
), streaks AS (
    SELECT run_name, arg_min(run_id, place) AS first_run_id, min(run_start_ts) AS first_start_ts,
           max(run_start_ts) AS last_start_ts, count(*) AS n_failed, max(place) + 1 AS place
    FROM runs WHERE run_status = 'FAILED' GROUP BY run_name, island
)
SELECT streaks.* EXCLUDE (place), run_id AS recovered_run_id, run_end_ts AS recovered_ts
FROM streaks LEFT JOIN runs USING (run_name, place)
