-- The approaches with a valid day in each object's current catalogue entry.
WITH listed AS (
    SELECT id, approach ->> '$.close_approach_date' AS date, approach ->> '$.orbiting_body' AS orbiting_body
    FROM (SELECT id, unnest(approaches) AS approach FROM {{current_catalog_entries}})
)
SELECT DISTINCT id, try_cast(date AS DATE) AS day, orbiting_body
FROM listed
WHERE regexp_full_match(date, '\d{4}-\d\d-\d\d') AND date >= '0001' AND day IS NOT NULL
