WITH entries AS (
    SELECT 'feed' AS source, fetched_ts, unnest(json_extract(body, '$.near_earth_objects.*[*]')) AS entry
    FROM {{checked_feed_documents}} WHERE readable
    UNION ALL
    SELECT 'catalog', fetched_ts, unnest(json_extract(body, '$.near_earth_objects[*]'))
    FROM {{checked_catalog_pages}} WHERE readable
), numbered AS (
    SELECT *, row_number() OVER () AS entry_no FROM entries
), fields AS (
    SELECT source, fetched_ts, entry_no, node.type = 'NULL' AS is_null,
           regexp_replace(node.fullkey, '^\$\.|\[\d+\]|"', '', 'g') AS path
    FROM numbered, LATERAL json_tree(entry) node
    WHERE node.fullkey != '$' AND node.fullkey NOT LIKE '%]'
)
SELECT source, path, count(DISTINCT entry_no) AS n_entries, count(DISTINCT entry_no) FILTER (is_null) AS n_null,
       min(fetched_ts) AS first_seen_ts, max(fetched_ts) AS last_seen_ts
FROM fields
GROUP BY source, path
