-- Without the run's id and start, which are new each time.
SELECT * EXCLUDE (page_no, fetched_ts, fetch_id) FROM {{unstaged_catalog_entries}}
WHERE page_no >= {{resume_page}}
QUALIFY rank() OVER (PARTITION BY id ORDER BY page_no, fetched_ts, fetch_id) = 1
