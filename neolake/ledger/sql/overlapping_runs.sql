WITH runs AS (FROM run_ledger WHERE run_end_ts > run_start_ts)
SELECT a.run_id, a.run_name, a.run_start_ts, a.run_end_ts, count(*) AS n_overlapping
FROM runs a JOIN runs b
  ON a.run_name = b.run_name AND a.run_id != b.run_id
 AND a.run_start_ts < b.run_end_ts AND b.run_start_ts < a.run_end_ts
GROUP BY ALL
