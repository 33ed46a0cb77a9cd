SELECT * EXCLUDE (reason) FROM {{catalog_entries}} WHERE reason IS NULL
