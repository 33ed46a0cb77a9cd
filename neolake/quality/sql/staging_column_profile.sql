WITH daily AS (SELECT CAST(COLUMNS(* EXCLUDE (run_id, run_name, run_created_d)) AS VARCHAR) FROM neo_daily),
catalog AS (SELECT CAST(COLUMNS(* EXCLUDE (run_id, run_name, run_created_d)) AS VARCHAR) FROM neo_catalog),
cells AS (
    SELECT 'neo_daily' AS table_name, * FROM daily UNPIVOT INCLUDE NULLS (cell FOR column_name IN (COLUMNS(*)))
    UNION ALL
    SELECT 'neo_catalog', * FROM catalog UNPIVOT INCLUDE NULLS (cell FOR column_name IN (COLUMNS(*)))
), typed AS (
    SELECT *,
           if(column_name IN ('est_diameter_min', 'est_diameter_max', 'velocity_kph', 'miss_distance_km',
                              'absolute_magnitude_h', 'n_close_approaches'), try_cast(cell AS DOUBLE), NULL) AS number,
           CASE WHEN NOT isfinite(number) THEN NULL WHEN number = 0 THEN '0' ELSE cell END AS usable
    FROM cells
), counted AS (
    SELECT *, count(usable) OVER (PARTITION BY table_name, column_name, usable) AS copies FROM typed
), profiled AS (
    SELECT 'neo_daily' AS table_name, column_name FROM (DESCRIBE neo_daily)
    UNION ALL
    SELECT 'neo_catalog', column_name FROM (DESCRIBE neo_catalog)
)
SELECT table_name, column_name, count(copies) AS n_rows, count(copies) - count(cell) AS n_null,
       count(cell) - count(usable) AS n_not_finite, count(DISTINCT usable) AS n_distinct,
       coalesce(max(copies), 0) AS top_count,
       min(number) FILTER (isfinite(number)) AS min_number, max(number) FILTER (isfinite(number)) AS max_number
FROM profiled LEFT JOIN counted USING (table_name, column_name)
WHERE column_name NOT IN ('run_id', 'run_name', 'run_created_d')
GROUP BY table_name, column_name
