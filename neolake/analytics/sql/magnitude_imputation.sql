WITH rows AS (
    SELECT id, run_id, absolute_magnitude_h AS h,
           CASE WHEN est_diameter_min > 0 AND est_diameter_max > 0
                THEN log10((est_diameter_min + est_diameter_max) / 2) END AS x
    FROM {{clean_catalog}}
)
SELECT id, run_id, h AS absolute_magnitude_h,
       CASE WHEN count(DISTINCT x) FILTER (h IS NOT NULL) OVER () > 1
            THEN regr_intercept(h, x) OVER () + regr_slope(h, x) OVER () * x END AS predicted_h,
       coalesce(h, predicted_h) AS filled_h
FROM rows
