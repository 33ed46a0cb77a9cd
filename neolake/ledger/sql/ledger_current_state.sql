WITH records AS (SELECT *, false AS reported FROM run_ledger UNION ALL SELECT *, true FROM run_updates)
SELECT r.* EXCLUDE (reported) REPLACE (left(r.run_message, 200) AS run_message),
       count(*) OVER (PARTITION BY run_id) AS n_records,
       run_id NOT IN (SELECT run_id FROM run_ledger) AS inserted
FROM records r
QUALIFY row_number() OVER (
    PARTITION BY run_id
    ORDER BY run_end_ts DESC, reported DESC, run_name, run_status, r.run_message, records_inserted, run_start_ts) = 1
