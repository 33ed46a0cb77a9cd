-- Catalogue staging with finite numbers only, and each row's place from newest to oldest.
WITH rows AS (
    SELECT * REPLACE (
        if(isfinite(absolute_magnitude_h), absolute_magnitude_h, NULL) AS absolute_magnitude_h,
        if(isfinite(est_diameter_min), est_diameter_min, NULL) AS est_diameter_min,
        if(isfinite(est_diameter_max), est_diameter_max, NULL) AS est_diameter_max)
    FROM neo_catalog
)
SELECT *, row_number() OVER (
    ORDER BY run_created_d DESC, id, name, absolute_magnitude_h, is_potentially_hazardous, est_diameter_min,
             est_diameter_max, n_close_approaches, run_id, run_name) AS age
FROM rows
