WITH source AS (
    SELECT * EXCLUDE (fetch_id, fetched_ts, entry_no, day) REPLACE (
        if(isfinite(est_diameter_min), est_diameter_min, NULL) AS est_diameter_min,
        if(isfinite(est_diameter_max), est_diameter_max, NULL) AS est_diameter_max,
        if(isfinite(velocity_kph), velocity_kph, NULL) AS velocity_kph,
        if(isfinite(miss_distance_km), miss_distance_km, NULL) AS miss_distance_km
    )
    FROM {{sound_feed_entries}}
    QUALIFY row_number() OVER (PARTITION BY id, date ORDER BY fetched_ts DESC, fetch_id DESC, entry_no) = 1
), compared AS (
    SELECT e.*, count(s.date) AS rows_replaced,
           bool_or((e.name, e.est_diameter_min, e.est_diameter_max, e.is_potentially_hazardous,
                    e.close_approach_date, e.velocity_kph, e.miss_distance_km, e.orbiting_body)
                   IS DISTINCT FROM
                   (s.name, s.est_diameter_min, s.est_diameter_max, s.is_potentially_hazardous,
                    s.close_approach_date, s.velocity_kph, s.miss_distance_km, s.orbiting_body)) AS differs
    FROM source e LEFT JOIN {{clean_daily}} s ON s.id IS NOT DISTINCT FROM e.id AND s.date = e.date
    GROUP BY ALL
)
SELECT * EXCLUDE (rows_replaced, differs), if(rows_replaced = 0, 'inserted', 'updated') AS action, rows_replaced
FROM compared WHERE differs
