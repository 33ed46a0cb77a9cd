WITH latest AS (
    SELECT * FROM {{checked_catalog_pages}}
    WHERE readable
    QUALIFY row_number() OVER (PARTITION BY page_no ORDER BY fetched_ts DESC, fetch_id DESC) = 1
), requested AS (
    SELECT unnest(range(max(total_pages))) AS page_no FROM {{checked_catalog_pages}}
)
SELECT page_no, fetch_id IS NOT NULL AS landed, fetch_id,
       CAST(json_array_length(body, '$.near_earth_objects') AS BIGINT) AS n_entries
FROM requested LEFT JOIN latest USING (page_no)
