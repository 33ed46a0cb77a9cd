WITH answers AS (
    SELECT 'feed' AS source, * FROM {{checked_feed_documents}}
    UNION ALL BY NAME
    SELECT 'catalog' AS source, * FROM {{checked_catalog_pages}}
)
SELECT source, CAST(fetched_ts AS DATE) AS fetch_day, count(*) AS n_requests,
       count(*) FILTER (readable) AS n_readable,
       count(*) FILTER (http_status = 200 AND NOT readable) AS n_bad_body,
       count(*) FILTER (http_status = 429) AS n_throttled,
       count(*) - count(http_status) AS n_no_answer,
       n_requests - n_readable - n_bad_body - n_throttled - n_no_answer AS n_other_error,
       CAST(coalesce(sum(strlen(body)), 0) AS BIGINT) AS body_bytes
FROM answers
GROUP BY source, fetch_day
