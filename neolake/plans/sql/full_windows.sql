SELECT min(day) AS window_start, max(day) AS window_end FROM {{history_days}} GROUP BY (day - DATE '2015-09-07') // 7
