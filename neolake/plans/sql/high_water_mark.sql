SELECT CAST(max(run_end_ts) AS DATE) FROM run_ledger WHERE run_name = 'DAILY_LOAD' AND run_status = 'SUCCESS'
