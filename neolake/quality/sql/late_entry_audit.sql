SELECT id, date, first(fetch_id ORDER BY fetched_ts, fetch_id) AS fetch_id,
       CAST(CAST(min(fetched_ts) AS DATE) - day AS INTEGER) AS days_late,
       count(DISTINCT fetch_id) AS n_documents, bool_or(is_potentially_hazardous) IS TRUE AS any_hazardous
FROM {{sound_feed_entries}} e
WHERE day <= {{high_water_mark}}
  AND NOT EXISTS (FROM neo_daily s WHERE s.id IS NOT DISTINCT FROM e.id AND s.date = e.date)
GROUP BY id, date, day
