SELECT * EXCLUDE (fetched_ts, entry_no, day) FROM {{sound_feed_entries}}
