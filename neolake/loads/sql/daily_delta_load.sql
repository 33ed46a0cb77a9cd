-- Without the run's id and start, which are new each time.
SELECT * FROM {{unstaged_feed_rows}} WHERE date > CAST({{high_water_mark}} AS VARCHAR) AND date <= '2025-06-24'
