WITH failures AS (
    SELECT *, lower(split_part(left(coalesce(run_message, ''), 200), chr(10), 1)) AS line
    FROM (FROM run_ledger UNION ALL FROM run_updates) WHERE run_status = 'FAILED'
)
SELECT run_name, trim(regexp_replace(regexp_replace(line, '[0-9]+', '#', 'g'), ' +', ' ', 'g'), ' ') AS cause,
       count(DISTINCT run_id) AS n_runs, min(run_start_ts) AS first_start_ts, max(run_start_ts) AS last_start_ts
FROM failures
GROUP BY ALL
