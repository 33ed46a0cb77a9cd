SELECT * FROM {{sound_catalog_entries}}
WHERE id IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY id ORDER BY fetched_ts DESC, fetch_id DESC, entry_no) = 1
