WITH placed AS (
    SELECT fetch_id,
           row_number() OVER (PARTITION BY id, date ORDER BY fetched_ts, fetch_id) = 1 AS is_first,
           row_number() OVER (PARTITION BY id, date ORDER BY fetched_ts DESC, fetch_id DESC) = 1 AS is_latest
    FROM {{sound_feed_entries}}
), sizes AS (
    SELECT fetch_id, coalesce(strlen(body), 0) AS body_bytes FROM feed_documents
)
SELECT fetch_id, body_bytes, count(*) FILTER (is_first) AS n_first_keys, count(*) FILTER (is_latest) AS n_latest_keys,
       n_first_keys + n_latest_keys > 0 AS keep
FROM sizes LEFT JOIN placed USING (fetch_id)
GROUP BY fetch_id, body_bytes
