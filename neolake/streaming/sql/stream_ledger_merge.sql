WITH records AS (
    FROM run_ledger UNION ALL SELECT * REPLACE (left(run_message, 200) AS run_message) FROM run_updates
)
SELECT run_id, l.run_name, r.run_status, r.run_message, r.records_inserted, l.run_start_ts, r.run_end_ts
FROM run_ledger l JOIN records r USING (run_id)
QUALIFY row_number() OVER (
    PARTITION BY run_id ORDER BY r.run_end_ts DESC, r.run_status, r.run_message, r.records_inserted) = 1
