WITH candidates AS (
    SELECT *, false AS stored FROM {{sound_feed_entries}} WHERE id IS NOT NULL
    UNION ALL BY NAME
    SELECT *, true AS stored FROM {{dim_object_latest}}
)
SELECT id, CAST(date AS DATE) AS last_day, name, est_diameter_min, est_diameter_max, is_potentially_hazardous,
       CASE WHEN stored THEN 'kept' WHEN bool_or(stored) OVER (PARTITION BY id) THEN 'updated'
            ELSE 'inserted' END AS action
FROM candidates
QUALIFY row_number() OVER (PARTITION BY id ORDER BY date DESC, stored, fetched_ts DESC, fetch_id DESC, entry_no) = 1
