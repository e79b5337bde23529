WITH s AS (SELECT (SELECT list(lower(word)) FROM stop_words WHERE list_name = 'cleaning') AS stops)
SELECT _id, coalesce(array_to_string(list_filter(regexp_extract_all(lower(regexp_replace(regexp_replace(regexp_replace(coalesce(text, ''), 'http[^\p{Z}\x09-\x0d\x1c-\x1f\x85]+', '', 'g'), '\[.*?\]\(.*?\)', '', 'g'), '[^A-Za-z0-9\p{Z}\x09-\x0d\x1c-\x1f\x85]', '', 'g')), '[^\p{Z}\x09-\x0d\x1c-\x1f\x85]+'), lambda x: NOT list_contains(s.stops, x)), ' '), '') AS clean_text FROM stored_posts, s
