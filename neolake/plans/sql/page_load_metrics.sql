WITH entries AS (
    SELECT page_no,
           CASE WHEN reason IS NOT NULL THEN 'rejected'
                WHEN EXISTS (FROM neo_catalog s WHERE s.id IS NOT DISTINCT FROM e.id) THEN 'stored'
                WHEN rank() OVER (PARTITION BY id, reason ORDER BY page_no, fetched_ts, fetch_id) = 1 THEN 'inserted'
                ELSE 'repeated' END AS outcome
    FROM {{catalog_entries}} e
), pages AS (
    SELECT page_no, count(*) AS n_documents, count(*) FILTER (readable) AS n_readable
    FROM {{checked_catalog_pages}}
    GROUP BY page_no
)
SELECT page_no, n_documents, n_readable, count(outcome) AS records_read,
       count(*) FILTER (outcome = 'rejected') AS records_rejected,
       count(*) FILTER (outcome = 'stored') AS records_stored,
       count(*) FILTER (outcome = 'inserted') AS records_inserted,
       count(*) FILTER (outcome = 'repeated') AS records_repeated,
       CAST(sum(records_inserted) OVER (ORDER BY page_no) AS BIGINT) AS inserted_so_far
FROM pages LEFT JOIN entries USING (page_no)
GROUP BY page_no, n_documents, n_readable
