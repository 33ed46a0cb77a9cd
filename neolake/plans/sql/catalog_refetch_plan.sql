WITH answers AS (
    SELECT *, row_number() OVER (PARTITION BY page_no ORDER BY fetched_ts DESC, fetch_id DESC) AS age
    FROM {{checked_catalog_pages}}
), announced AS (
    SELECT unnest(range(max(total_pages))) AS page_no FROM answers
)
SELECT page_no, count(fetch_id) AS n_attempts, max(http_status) FILTER (age = 1) AS last_status,
       max(fetched_ts) AS last_fetched_ts, arg_min(fetch_id, age) FILTER (readable) AS last_good_fetch_id
FROM announced LEFT JOIN answers USING (page_no)
GROUP BY page_no
HAVING count(*) FILTER (age = 1 AND readable) = 0
