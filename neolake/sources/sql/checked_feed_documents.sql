-- Every feed document, and whether it is readable.
SELECT *,
       CASE WHEN http_status = 200 AND json_valid(body)
            THEN json_type(body, '$.near_earth_objects') = 'OBJECT' END IS TRUE AS readable
FROM feed_documents
