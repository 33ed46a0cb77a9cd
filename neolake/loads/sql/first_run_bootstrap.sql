WITH daily AS (SELECT date FROM {{first_feed_copies}}),
catalog AS (
    SELECT id FROM {{sound_catalog_entries}}
    QUALIFY rank() OVER (PARTITION BY id ORDER BY page_no, fetched_ts, fetch_id) = 1
)
SELECT 1 AS run_no, 'DAILY_LOAD' AS run_name, 'FULL' AS run_mode, 'SUCCESS' AS run_status,
       count(*) AS records_inserted, min(date) AS first_date, max(date) AS last_date
FROM daily WHERE date BETWEEN '2015-09-07' AND '2024-12-31'
UNION ALL
SELECT 1, 'CATALOG_LOAD', 'FULL', 'SUCCESS', count(*), NULL, NULL FROM catalog
UNION ALL
SELECT 2, 'DAILY_LOAD', 'DELTA', 'SUCCESS', count(*), min(date), max(date)
FROM daily WHERE date BETWEEN '2025-01-01' AND '2025-06-24'
UNION ALL
SELECT 2, 'CATALOG_LOAD', 'DELTA', 'SUCCESS', 0, NULL, NULL
