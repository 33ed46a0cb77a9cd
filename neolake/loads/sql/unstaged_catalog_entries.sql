SELECT * EXCLUDE (entry_no, total_pages, approaches), 'CATALOG_LOAD' AS run_name
FROM {{sound_catalog_entries}} e
WHERE NOT EXISTS (FROM neo_catalog s WHERE s.id IS NOT DISTINCT FROM e.id)
