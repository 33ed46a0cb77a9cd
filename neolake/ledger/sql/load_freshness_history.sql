WITH runs AS (
    SELECT run_name, run_end_ts,
           CAST(run_start_ts AT TIME ZONE 'UTC' AT TIME ZONE 'Europe/Paris' AS DATE) AS started,
           if(run_status = 'SUCCESS', CAST(run_end_ts AT TIME ZONE 'UTC' AT TIME ZONE 'Europe/Paris' AS DATE), NULL)
               AS succeeded
    FROM run_ledger
), starts AS (
    SELECT run_name, started AS day, count(*) AS n FROM runs GROUP BY ALL
), successes AS (
    SELECT run_name, succeeded AS day, count(*) AS n, max(run_end_ts) AS last_ts FROM runs GROUP BY ALL
), days AS (
    SELECT run_name, unnest((SELECT list(day) FROM {{history_days}})) AS day FROM (SELECT DISTINCT run_name FROM runs)
)
SELECT d.run_name, d.day AS local_day, coalesce(starts.n, 0) AS n_started, if(s.day = d.day, s.n, 0) AS n_succeeded,
       s.last_ts AS last_success_ts, CAST(d.day - s.day AS INTEGER) AS days_behind
FROM days d
LEFT JOIN starts ON starts.run_name = d.run_name AND starts.day = d.day
ASOF LEFT JOIN successes s ON s.run_name = d.run_name AND s.day <= d.day
