SELECT CASE WHEN count(run_end_ts) > 0 THEN (SELECT count(*) // 100 FROM neo_catalog) ELSE 0 END
FROM run_ledger
WHERE run_name = 'CATALOG_LOAD' AND run_status = 'SUCCESS'
