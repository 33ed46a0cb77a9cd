WITH answers AS (
    SELECT *, row_number() OVER (PARTITION BY start_date, end_date ORDER BY fetched_ts DESC, fetch_id DESC) AS age
    FROM {{checked_feed_documents}}
)
SELECT start_date, end_date, count(*) AS n_attempts,
       coalesce(min(age) FILTER (readable) - 1, count(*)) AS failed_since,
       max(http_status) FILTER (age = 1) AS last_status,
       max(fetched_ts) AS last_fetched_ts,
       arg_min(fetch_id, age) FILTER (readable) AS last_good_fetch_id
FROM answers
GROUP BY start_date, end_date
HAVING failed_since > 0
