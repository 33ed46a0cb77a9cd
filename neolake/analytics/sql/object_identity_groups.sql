WITH RECURSIVE pairs AS (
    SELECT DISTINCT id, nullif(lower(trim(name, ' ')), '') AS name
    FROM (SELECT id, name FROM neo_daily UNION SELECT id, name FROM neo_catalog)
    WHERE id IS NOT NULL
), reached (id, other) AS (
    SELECT id, id FROM pairs
    UNION
    SELECT reached.id, b.id FROM reached JOIN pairs a ON a.id = reached.other JOIN pairs b USING (name)
)
SELECT reached.id, min(other) AS object_key, count(DISTINCT other) AS n_ids, count(DISTINCT name) AS n_names
FROM reached JOIN pairs ON pairs.id = reached.other
GROUP BY reached.id
