SELECT * FROM {{unstaged_feed_rows}} WHERE date BETWEEN '2015-09-07' AND CAST({{high_water_mark}} AS VARCHAR)
