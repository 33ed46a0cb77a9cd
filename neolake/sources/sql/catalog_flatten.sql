SELECT * EXCLUDE (fetched_ts, approaches) FROM {{sound_catalog_entries}}
