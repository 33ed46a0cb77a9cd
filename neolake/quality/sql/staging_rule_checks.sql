WITH rows AS (SELECT *, count(*) OVER (PARTITION BY id, date) AS copies FROM {{clean_daily}}),
findings AS (
    SELECT id, date, run_id, unnest([
        if(trim(id, ' ') != '', NULL, 'blank_id'),
        if(day IS NOT NULL, NULL, 'bad_day'),
        if(close_approach_date = date, NULL, 'date_mismatch'),
        if(0 < est_diameter_min AND est_diameter_min <= est_diameter_max, NULL, 'bad_diameter'),
        if(velocity_kph > 0, NULL, 'bad_speed'),
        if(miss_distance_km > 0, NULL, 'bad_distance'),
        if(copies = 1, NULL, 'repeated_key'),
        if(run_id IN (SELECT run_id FROM run_ledger), NULL, 'unknown_run')]) AS rule
    FROM rows
)
SELECT * FROM findings WHERE rule IS NOT NULL
