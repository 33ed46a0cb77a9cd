SELECT fetch_id, entry_no, page_no, id, reason FROM {{catalog_entries}} WHERE reason IS NOT NULL
UNION ALL BY NAME
SELECT fetch_id, page_no, if(http_status = 200, 'bad_body', 'bad_status') AS reason
FROM {{checked_catalog_pages}} WHERE NOT readable
