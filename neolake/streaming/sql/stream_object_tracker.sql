SELECT id, count(*) AS n_entries, min(day) AS first_day, max(day) AS last_day,
       first(name ORDER BY day DESC, fetched_ts DESC, fetch_id DESC, entry_no) AS name,
       first(is_potentially_hazardous ORDER BY day DESC, fetched_ts DESC, fetch_id DESC, entry_no)
           AS is_potentially_hazardous,
       min(miss_distance_km) FILTER (measured) AS closest_miss_km,
       first(day ORDER BY miss_distance_km, day) FILTER (measured) AS closest_day
FROM (SELECT *, miss_distance_km > 0 AND isfinite(miss_distance_km) AS measured FROM {{sound_feed_entries}})
WHERE id IS NOT NULL
GROUP BY id
