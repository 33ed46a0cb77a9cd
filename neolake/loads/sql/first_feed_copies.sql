-- The sound entries that stand in the first document of their key.
SELECT * EXCLUDE (fetch_id, fetched_ts, entry_no, day) FROM {{sound_feed_entries}}
QUALIFY rank() OVER (PARTITION BY id, date ORDER BY fetched_ts, fetch_id) = 1
