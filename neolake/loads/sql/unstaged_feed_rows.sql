SELECT *, 'DAILY_LOAD' AS run_name
FROM {{first_feed_copies}} e
WHERE NOT EXISTS (FROM neo_daily s WHERE s.id IS NOT DISTINCT FROM e.id AND s.date = e.date)
