-- A refresh leaves the history as a rebuild would.
SELECT *,
       id IN (SELECT id FROM {{clean_daily}}
              WHERE id IS NOT NULL AND day IS NOT NULL AND run_created_d >= '2024-01-01') AS refreshed
FROM {{dim_object_history}}
