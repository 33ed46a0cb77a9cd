-- Daily staging with finite numbers only, the valid day if any, and each row's place from newest to oldest.
WITH rows AS (
    SELECT * REPLACE (
        if(isfinite(est_diameter_min), est_diameter_min, NULL) AS est_diameter_min,
        if(isfinite(est_diameter_max), est_diameter_max, NULL) AS est_diameter_max,
        if(isfinite(velocity_kph), velocity_kph, NULL) AS velocity_kph,
        if(isfinite(miss_distance_km), miss_distance_km, NULL) AS miss_distance_km)
    FROM neo_daily
)
SELECT *,
       CASE WHEN regexp_full_match(date, '\d{4}-\d\d-\d\d') AND date >= '0001' THEN try_cast(date AS DATE) END AS day,
       row_number() OVER (
           ORDER BY run_created_d DESC, id, date, name, est_diameter_min, est_diameter_max, is_potentially_hazardous,
                    close_approach_date, velocity_kph, miss_distance_km, orbiting_body, run_id, run_name) AS age
FROM rows
