SELECT run_name, run_status, count(*) AS n_runs, CAST(sum(records_inserted) AS BIGINT) AS records_inserted,
       min(run_start_ts) AS first_start_ts, max(run_end_ts) AS last_end_ts,
       avg(seconds) FILTER (seconds >= 0) AS avg_seconds, max(seconds) FILTER (seconds >= 0) AS max_seconds
FROM (SELECT *, (epoch_us(run_end_ts) - epoch_us(run_start_ts)) / 1e6 AS seconds FROM run_ledger)
GROUP BY run_name, run_status
