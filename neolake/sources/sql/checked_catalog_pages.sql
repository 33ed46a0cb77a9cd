-- Every catalogue page, whether it is readable, and if so the pages that it announces.
SELECT *,
       CASE WHEN http_status = 200 AND json_valid(body) THEN
            CASE WHEN json_type(body, '$.near_earth_objects') = 'ARRAY'
                 THEN CAST(body ->> '$.page.total_pages' AS BIGINT) END END AS total_pages,
       total_pages IS NOT NULL AS readable
FROM catalog_pages
