WITH source AS (
    SELECT id, name, absolute_magnitude_h, is_potentially_hazardous, est_diameter_min, est_diameter_max,
           n_close_approaches
    FROM {{current_catalog_entries}}
), stored AS (
    SELECT * EXCLUDE (run_id, run_name, run_created_d, age) FROM {{newest_catalog_rows}}
), matched AS (
    SELECT e.*, concat_ws(',',
        if(e.name IS DISTINCT FROM s.name, 'name', NULL),
        if(e.absolute_magnitude_h IS DISTINCT FROM s.absolute_magnitude_h, 'absolute_magnitude_h', NULL),
        if(e.is_potentially_hazardous IS DISTINCT FROM s.is_potentially_hazardous, 'is_potentially_hazardous', NULL),
        if(e.est_diameter_min IS DISTINCT FROM s.est_diameter_min, 'est_diameter_min', NULL),
        if(e.est_diameter_max IS DISTINCT FROM s.est_diameter_max, 'est_diameter_max', NULL),
        if(e.n_close_approaches IS DISTINCT FROM s.n_close_approaches, 'n_close_approaches', NULL)) AS changed
    FROM source e JOIN stored s USING (id)
)
SELECT * EXCLUDE (changed), if(changed = '', 'unchanged', 'updated') AS action, changed AS changed_columns FROM matched
UNION ALL
SELECT *, 'inserted', '' FROM source ANTI JOIN stored USING (id)
UNION ALL
SELECT *, 'unlisted', '' FROM stored ANTI JOIN source USING (id)
