-- Without the run's id and start, which are new each time.
SELECT * FROM {{unstaged_feed_rows}} WHERE date BETWEEN '2015-09-07' AND '2025-06-24'
