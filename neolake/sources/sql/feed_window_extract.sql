SELECT window_start, window_end,
       count(body) FILTER (http_status = 200) AS n_landed,
       CAST(coalesce(sum(strlen(body)) FILTER (http_status = 200), 0) AS BIGINT) AS landed_bytes,
       count(fetch_id) - n_landed AS n_failed
FROM {{full_windows}} LEFT JOIN feed_documents ON start_date BETWEEN window_start AND window_end
GROUP BY window_start, window_end
