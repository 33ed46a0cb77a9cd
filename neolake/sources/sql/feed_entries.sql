-- Every entry of a readable feed document, with its first fault as the reason.
WITH lists AS (
    SELECT * EXCLUDE (body),
           unnest(map_entries(CAST(body -> '$.near_earth_objects' AS MAP(VARCHAR, JSON[])))) AS listed
    FROM {{checked_feed_documents}}
    WHERE readable
), entries AS (
    SELECT * EXCLUDE (listed), listed.key AS date, unnest(listed.value) AS entry,
           CAST(generate_subscripts(listed.value, 1) - 1 AS INTEGER) AS entry_no
    FROM lists
), fields AS (
    SELECT * EXCLUDE (entry),
           CASE WHEN regexp_full_match(date, '\d{4}-\d\d-\d\d') AND date >= '0001'
                THEN try_cast(date AS DATE) END AS day,
           entry ->> '$.id' AS id,
           entry ->> '$.name' AS name,
           CAST(entry ->> '$.estimated_diameter.meters.estimated_diameter_min' AS DOUBLE) AS est_diameter_min,
           CAST(entry ->> '$.estimated_diameter.meters.estimated_diameter_max' AS DOUBLE) AS est_diameter_max,
           CAST(entry ->> '$.is_potentially_hazardous_asteroid' AS BOOLEAN) AS is_potentially_hazardous,
           json_array_length(entry, '$.close_approach_data') AS n_approaches,
           entry ->> '$.close_approach_data[0].close_approach_date' AS close_approach_date,
           entry ->> '$.close_approach_data[0].orbiting_body' AS orbiting_body,
           lower(trim(entry ->> '$.close_approach_data[0].relative_velocity.kilometers_per_hour', ' ')) AS speed,
           lower(trim(entry ->> '$.close_approach_data[0].miss_distance.kilometers', ' ')) AS distance,
           'nan|[+-]?(\d+\.?\d*|\.\d+)(e[+-]?\d+)?' AS number_text
    FROM entries
)
SELECT fetch_id, fetched_ts, entry_no, day,
       id, date, name, est_diameter_min, est_diameter_max, is_potentially_hazardous, close_approach_date,
       try_cast(nullif(speed, 'nan') AS DOUBLE) AS velocity_kph,
       try_cast(nullif(distance, 'nan') AS DOUBLE) AS miss_distance_km,
       orbiting_body,
       CASE WHEN day IS NULL OR day < start_date OR day > end_date THEN 'bad_day'
            WHEN est_diameter_min IS NULL OR est_diameter_max IS NULL THEN 'no_diameter'
            WHEN coalesce(n_approaches, 0) = 0 THEN 'no_approach'
            WHEN (regexp_full_match(speed, number_text) AND regexp_full_match(distance, number_text)) IS NOT TRUE
            THEN 'bad_number' END AS reason
FROM fields
