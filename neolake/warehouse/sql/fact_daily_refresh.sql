WITH arrivals AS (
    SELECT day AS approach_day,
           CASE WHEN max(run_created_d) < TIMESTAMP '2024-01-01' THEN 'kept'
                WHEN min(run_created_d) < TIMESTAMP '2024-01-01' THEN 'updated' ELSE 'inserted' END AS action
    FROM {{clean_daily}} GROUP BY day
)
SELECT * FROM {{fact_approach_daily}} JOIN arrivals USING (approach_day)
