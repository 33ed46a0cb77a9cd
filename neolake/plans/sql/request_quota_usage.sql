WITH requests AS (
    SELECT fetched_ts, http_status FROM feed_documents UNION ALL SELECT fetched_ts, http_status FROM catalog_pages
), counted AS (
    SELECT *, count(*) OVER (ORDER BY fetched_ts RANGE INTERVAL '00:59:59.999999' PRECEDING) AS in_last_hour
    FROM requests
)
SELECT CAST(fetched_ts AS DATE) AS fetch_day, count(*) AS n_requests,
       count(*) FILTER (http_status = 429) AS n_throttled, max(in_last_hour) AS peak_requests
FROM counted
GROUP BY fetch_day
