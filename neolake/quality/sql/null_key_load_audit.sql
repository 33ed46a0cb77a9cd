WITH entries AS (
    SELECT id, date,
           EXISTS (FROM neo_daily s WHERE s.id IS NOT DISTINCT FROM e.id AND s.date = e.date) AS null_safe,
           EXISTS (FROM neo_daily s WHERE s.id = e.id AND s.date = e.date) AS plain
    FROM {{sound_feed_entries}} e
)
SELECT date, count(*) AS n_entries, count(*) - count(id) AS n_null_ids,
       count(*) FILTER (NOT null_safe) AS new_null_safe, count(*) FILTER (NOT plain) AS new_plain,
       new_plain - new_null_safe AS reloaded
FROM entries
GROUP BY date
