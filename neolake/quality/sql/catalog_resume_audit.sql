SELECT id, min(page_no) AS first_page, max(page_no) AS last_page, count(*) AS n_entries,
       bool_or(is_potentially_hazardous) IS TRUE AS any_hazardous
FROM {{sound_catalog_entries}} e
WHERE NOT EXISTS (FROM neo_catalog s WHERE s.id IS NOT DISTINCT FROM e.id)
GROUP BY id
HAVING last_page < {{resume_page}}
