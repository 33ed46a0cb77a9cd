SELECT 1 AS run_no, 'DAILY_LOAD' AS run_name, 'SUCCESS' AS run_status, count(*) AS records_inserted,
       count(*) AS stored_rows, CAST(0 AS BIGINT) AS keys_shared
FROM {{daily_full_load}}
UNION ALL
SELECT 2, 'DAILY_LOAD', 'SUCCESS', 0, 0, 0
