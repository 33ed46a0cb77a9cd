WITH listed AS (SELECT DISTINCT id, day, true AS listed FROM {{listed_approaches}}),
staged AS (SELECT DISTINCT id, day, true AS staged FROM {{clean_daily}}),
days AS (FROM listed FULL JOIN staged USING (id, day) WHERE day BETWEEN DATE '2015-09-07' AND DATE '2025-06-24')
SELECT id, count(*) FILTER (listed AND staged) AS n_both,
       count(*) FILTER (listed AND staged IS NULL) AS n_only_listed,
       count(*) FILTER (staged AND listed IS NULL) AS n_only_staged,
       min(day) FILTER (staged IS NULL) AS first_missing_day
FROM {{current_catalog_entries}} LEFT JOIN days USING (id)
GROUP BY id
