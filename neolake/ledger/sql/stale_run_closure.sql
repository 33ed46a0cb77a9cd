WITH runs AS (
    SELECT *, run_status = 'IN PROGRESS' AND run_start_ts < TIMESTAMP '2025-06-23 19:00:00' AS closed FROM run_ledger
)
SELECT * FROM runs WHERE NOT closed
UNION ALL
SELECT run_id, run_name, 'FAILED', 'Run abandoned: it never reported its end', CAST(stored_rows AS INTEGER),
       run_start_ts, TIMESTAMP '2025-06-24 19:00:00', closed
FROM runs JOIN {{ledger_row_reconciliation}} USING (run_id) WHERE closed
