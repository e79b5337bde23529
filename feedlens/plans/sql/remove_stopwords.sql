WITH s AS (SELECT (SELECT list(lower(word)) FROM stop_words WHERE list_name = 'cleaning') AS stops)
SELECT post_id, coalesce(array_to_string(list_filter(regexp_extract_all(coalesce(text, ''), '[^\p{Z}\x09-\x0d\x1c-\x1f\x85]+'), lambda x: NOT list_contains(s.stops, lower(x))), ' '), '') AS text FROM raw_posts, s
