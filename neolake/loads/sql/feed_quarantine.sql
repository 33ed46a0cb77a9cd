SELECT fetch_id, date, entry_no, id, reason FROM {{feed_entries}} WHERE reason IS NOT NULL
UNION ALL BY NAME
SELECT fetch_id, if(http_status = 200, 'bad_body', 'bad_status') AS reason
FROM {{checked_feed_documents}} WHERE NOT readable
