WITH windows AS (
    SELECT 'FULL' AS run_mode, window_start, window_end FROM {{full_windows}}
    UNION ALL
    SELECT 'DELTA', day, day FROM {{history_days}} WHERE day > {{high_water_mark}}
)
SELECT run_mode, CAST(row_number() OVER (PARTITION BY run_mode ORDER BY window_start) AS INTEGER) AS window_no,
       window_start, window_end
FROM windows
