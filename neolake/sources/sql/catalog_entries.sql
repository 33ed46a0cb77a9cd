-- Every entry of a readable catalogue page, with its first fault as the reason.
WITH lists AS (
    SELECT *, CAST(body -> '$.near_earth_objects' AS JSON[]) AS listed FROM {{checked_catalog_pages}} WHERE readable
), entries AS (
    SELECT fetch_id, fetched_ts, CAST(generate_subscripts(listed, 1) - 1 AS INTEGER) AS entry_no, page_no, total_pages,
           unnest(listed) AS entry
    FROM lists
)
SELECT * EXCLUDE (entry),
       entry ->> '$.id' AS id,
       entry ->> '$.name' AS name,
       CAST(entry ->> '$.absolute_magnitude_h' AS DOUBLE) AS absolute_magnitude_h,
       CAST(entry ->> '$.is_potentially_hazardous_asteroid' AS BOOLEAN) AS is_potentially_hazardous,
       CAST(entry ->> '$.estimated_diameter.meters.estimated_diameter_min' AS DOUBLE) AS est_diameter_min,
       CAST(entry ->> '$.estimated_diameter.meters.estimated_diameter_max' AS DOUBLE) AS est_diameter_max,
       CAST(entry -> '$.close_approach_data' AS JSON[]) AS approaches,
       len(approaches) AS n_close_approaches,
       CASE WHEN est_diameter_min IS NULL OR est_diameter_max IS NULL THEN 'no_diameter'
            WHEN approaches IS NULL THEN 'no_approach' END AS reason
FROM entries
