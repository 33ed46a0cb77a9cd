WITH reports AS (SELECT *, count(*) OVER (PARTITION BY run_id) AS n FROM (SELECT DISTINCT * FROM run_updates))
SELECT run_id, l.run_name, r.run_status, left(r.run_message, 200) AS run_message, r.records_inserted, l.run_start_ts,
       r.run_end_ts, 'updated' AS outcome
FROM run_ledger l JOIN reports r USING (run_id) WHERE n = 1
UNION ALL
SELECT *, 'ambiguous' FROM run_ledger WHERE run_id IN (SELECT run_id FROM reports WHERE n > 1)
UNION ALL
SELECT *, 'untouched' FROM run_ledger WHERE run_id NOT IN (SELECT run_id FROM reports)
