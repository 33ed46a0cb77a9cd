SELECT * FROM {{unstaged_feed_rows}}
