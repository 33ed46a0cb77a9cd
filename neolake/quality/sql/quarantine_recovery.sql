SELECT id, date, count(reason) AS n_rejected, count(*) - n_rejected AS n_sound,
       last(fetch_id ORDER BY fetched_ts, fetch_id) FILTER (reason IS NOT NULL) AS last_fetch_id,
       last(reason ORDER BY fetched_ts, fetch_id, entry_no) FILTER (reason IS NOT NULL) AS last_reason,
       CASE WHEN EXISTS (FROM neo_daily s WHERE s.id IS NOT DISTINCT FROM e.id AND s.date = e.date) THEN 'staged'
            WHEN n_sound > 0 THEN 'loadable' ELSE 'lost' END AS fate
FROM {{feed_entries}} e
GROUP BY id, date
HAVING n_rejected > 0
