WITH settings AS (
    SELECT left(param_value, 10) AS day FROM load_params WHERE param_name = 's_full_refresh_date_ts'
), start AS (
    SELECT coalesce(min(day), '2015-09-07') FROM settings WHERE CAST(try_cast(day AS DATE) AS VARCHAR) = day
), rows AS (
    SELECT date, false AS added FROM {{clean_daily}} WHERE day IS NOT NULL
    UNION ALL
    SELECT date, true FROM {{unstaged_feed_rows}}
)
SELECT date, count(*) FILTER (NOT added) AS rows_before, count(*) FILTER (added) AS rows_added, count(*) AS rows_after
FROM rows
WHERE date BETWEEN (FROM start) AND '2025-06-24'
GROUP BY date
