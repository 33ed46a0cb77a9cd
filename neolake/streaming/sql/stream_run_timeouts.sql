SELECT l.run_id, l.run_name, l.run_start_ts, min(r.run_end_ts) AS reported_ts, reported_ts IS NULL AS timed_out
FROM run_ledger l LEFT JOIN run_updates r
  ON r.run_id = l.run_id AND r.run_end_ts BETWEEN l.run_start_ts AND l.run_start_ts + INTERVAL 6 HOUR
GROUP BY l.run_id, l.run_name, l.run_start_ts
