-- Only the keys, since any one entry of a key may be passed on.
SELECT DISTINCT id, date FROM {{sound_feed_entries}}
