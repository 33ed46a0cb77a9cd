SELECT * EXCLUDE (reason) FROM {{feed_entries}} WHERE reason IS NULL
