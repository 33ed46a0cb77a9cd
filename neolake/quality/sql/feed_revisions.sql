WITH versions AS (
    SELECT * FROM {{sound_feed_entries}}
    WHERE id IS NOT NULL
    QUALIFY entry_no = min(entry_no) OVER (PARTITION BY id, date, fetch_id)
)
SELECT id, date, fetch_id, velocity_kph, miss_distance_km, is_potentially_hazardous,
       lag(fetch_id) OVER answers AS previous_fetch_id,
       lag(velocity_kph) OVER answers AS previous_velocity_kph,
       lag(miss_distance_km) OVER answers AS previous_miss_distance_km,
       lag(is_potentially_hazardous) OVER answers AS previous_is_potentially_hazardous
FROM versions
WINDOW answers AS (PARTITION BY id, date ORDER BY fetched_ts, fetch_id)
QUALIFY previous_fetch_id IS NOT NULL
    AND (velocity_kph, miss_distance_km, is_potentially_hazardous)
        IS DISTINCT FROM (previous_velocity_kph, previous_miss_distance_km, previous_is_potentially_hazardous)
