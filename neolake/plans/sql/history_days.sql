SELECT CAST(unnest(generate_series(DATE '2015-09-07', DATE '2025-06-24', INTERVAL 1 DAY)) AS DATE) AS day
