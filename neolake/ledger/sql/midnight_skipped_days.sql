WITH runs AS (
    SELECT run_id, CAST(run_start_ts AS DATE) AS started, CAST(run_end_ts AS DATE) AS ended
    FROM run_ledger WHERE run_name = 'DAILY_LOAD' AND run_status = 'SUCCESS' AND run_end_ts IS NOT NULL
)
SELECT run_id, day AS skipped_day, day IN (SELECT started FROM runs) AS covered,
       (SELECT count(*) FROM neo_daily WHERE date = CAST(day AS VARCHAR)) AS staged_rows
FROM runs JOIN {{history_days}} ON day > started AND day <= ended
