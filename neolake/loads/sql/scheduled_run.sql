WITH setting AS (
    SELECT string_agg(DISTINCT upper(param_value)) AS mode FROM load_params WHERE param_name = 'EXECUTION_MODE'
), counts AS (
    SELECT (mode = 'FULL' OR mode = 'DELTA' AND {{high_water_mark}} IS NOT NULL) IS TRUE AS runs,
           if(mode = 'FULL', (SELECT count(*) FROM {{daily_full_load}}),
                             (SELECT count(*) FROM {{daily_delta_load}})) AS daily_added,
           if(mode = 'FULL', (SELECT count(*) FROM {{catalog_full_load}}),
                             (SELECT count(*) FROM {{catalog_delta_load}})) AS catalog_added,
           (SELECT count(*) FROM neo_daily) AS daily_before,
           (SELECT count(*) FROM neo_catalog) AS catalog_before
    FROM setting
)
SELECT 'DAILY_LOAD' AS run_name, 'SUCCESS' AS run_status, daily_added AS records_inserted,
       daily_before + daily_added AS staged_rows, 'DELTA' AS mode_after
FROM counts WHERE runs
UNION ALL
SELECT 'CATALOG_LOAD', 'SUCCESS', catalog_added, catalog_before + catalog_added, 'DELTA' FROM counts WHERE runs
UNION ALL
SELECT 'DAILY_LOAD', 'FAILED', 0, daily_before, NULL FROM counts WHERE NOT runs
