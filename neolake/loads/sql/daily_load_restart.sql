SELECT * EXCLUDE (run_name), if(date <= '2020-12-27', 1, 2) AS attempt,
       if(attempt = 1, 'IN PROGRESS', 'SUCCESS') AS run_status
FROM {{daily_full_load}}
