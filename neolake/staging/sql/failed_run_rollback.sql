WITH staged AS (
    SELECT 'neo_daily' AS table_name, run_id, id, date FROM neo_daily
    UNION ALL
    SELECT 'neo_catalog', run_id, id, '' FROM neo_catalog
), marked AS (
    SELECT *, run_id IN (SELECT run_id FROM run_ledger WHERE run_status = 'FAILED') AS failed FROM staged
), judged AS (
    SELECT *, bool_and(failed) OVER (PARTITION BY table_name, id, date) AS lost FROM marked
)
SELECT table_name, run_id, count(*) AS rows_removed, count(DISTINCT (id, date)) FILTER (lost) AS keys_lost
FROM judged WHERE failed
GROUP BY table_name, run_id
