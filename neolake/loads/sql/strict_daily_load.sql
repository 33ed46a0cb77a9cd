-- Without the wording of the message.
WITH faults AS (
    SELECT count(*) FILTER (entry_no IS NULL) AS bad_documents, count(entry_no) AS bad_entries,
           first(fetch_id ORDER BY fetched_ts, fetch_id) AS first_bad_fetch_id
    FROM {{feed_quarantine}} JOIN feed_documents USING (fetch_id)
), outcome AS (
    SELECT *, if(first_bad_fetch_id IS NULL, (SELECT count(*) FROM {{daily_full_load}}), 0) AS records_inserted
    FROM faults
)
SELECT if(first_bad_fetch_id IS NULL, 'SUCCESS', 'FAILED') AS run_status, records_inserted,
       records_inserted + (SELECT count(*) FROM neo_daily) AS staged_rows,
       bad_documents, bad_entries, first_bad_fetch_id
FROM outcome
