WITH staged AS (SELECT run_id, 1 AS one FROM neo_daily UNION ALL SELECT run_id, 1 FROM neo_catalog)
SELECT run_id, run_status, CAST(records_inserted AS BIGINT) AS claimed_rows, count(one) AS stored_rows,
       CASE WHEN run_status IS NULL THEN 'unlogged'
            WHEN run_status != 'SUCCESS' AND stored_rows > 0 THEN 'partial'
            WHEN claimed_rows = stored_rows THEN 'ok'
            ELSE if(claimed_rows > stored_rows, 'overstated', 'understated') END AS verdict
FROM run_ledger FULL JOIN staged USING (run_id)
GROUP BY run_id, run_status, records_inserted
