WITH entries AS (
    SELECT day,
           CASE WHEN reason IS NOT NULL THEN 'rejected'
                WHEN EXISTS (FROM neo_daily s WHERE s.id IS NOT DISTINCT FROM e.id AND s.date = e.date) THEN 'stored'
                WHEN rank() OVER (PARTITION BY id, date, reason ORDER BY fetched_ts, fetch_id) = 1 THEN 'inserted'
                ELSE 'repeated' END AS outcome
    FROM {{feed_entries}} e
)
SELECT window_start, count(outcome) AS records_read,
       count(*) FILTER (outcome = 'rejected') AS records_rejected,
       count(*) FILTER (outcome = 'stored') AS records_stored,
       count(*) FILTER (outcome = 'inserted') AS records_inserted,
       count(*) FILTER (outcome = 'repeated') AS records_repeated,
       CAST(sum(records_inserted) OVER (ORDER BY window_start) AS BIGINT) AS inserted_so_far
FROM {{full_windows}} LEFT JOIN entries ON day BETWEEN window_start AND window_end
GROUP BY window_start
