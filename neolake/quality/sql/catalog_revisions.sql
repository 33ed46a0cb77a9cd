WITH versions AS (
    SELECT * FROM {{sound_catalog_entries}}
    WHERE id IS NOT NULL
    QUALIFY entry_no = min(entry_no) OVER (PARTITION BY id, fetch_id)
)
SELECT id, fetch_id, absolute_magnitude_h, est_diameter_min, est_diameter_max, is_potentially_hazardous,
       lag(fetch_id) OVER answers AS previous_fetch_id,
       lag(absolute_magnitude_h) OVER answers AS previous_absolute_magnitude_h,
       lag(est_diameter_min) OVER answers AS previous_est_diameter_min,
       lag(est_diameter_max) OVER answers AS previous_est_diameter_max,
       lag(is_potentially_hazardous) OVER answers AS previous_is_potentially_hazardous
FROM versions
WINDOW answers AS (PARTITION BY id ORDER BY fetched_ts, fetch_id)
QUALIFY previous_fetch_id IS NOT NULL
    AND (absolute_magnitude_h, est_diameter_min, est_diameter_max, is_potentially_hazardous) IS DISTINCT FROM
        (previous_absolute_magnitude_h, previous_est_diameter_min, previous_est_diameter_max,
         previous_is_potentially_hazardous)
