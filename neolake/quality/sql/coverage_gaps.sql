WITH missing AS (
    SELECT day, day - CAST(row_number() OVER (ORDER BY day) AS INTEGER) AS island,
           EXISTS (FROM {{checked_feed_documents}} WHERE readable AND day BETWEEN start_date AND end_date) AS landed
    FROM {{history_days}}
    WHERE CAST(day AS VARCHAR) NOT IN (SELECT date FROM neo_daily)
)
SELECT min(day) AS gap_start, max(day) AS gap_end, CAST(count(*) AS INTEGER) AS n_days,
       CAST(count(*) FILTER (landed) AS INTEGER) AS n_days_landed
FROM missing
GROUP BY island
