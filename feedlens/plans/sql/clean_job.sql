WITH s AS (SELECT (SELECT list(lower(word)) FROM stop_words WHERE list_name = 'cleaning') AS stops)
SELECT platform, post_id, author, coalesce(title, '') AS title, text, score, created_utc, num_comments,
       coalesce(array_to_string(list_filter(regexp_extract_all(trim(regexp_replace(regexp_replace(regexp_replace(coalesce(text, ''), 'http[^\p{Z}\x09-\x0d\x1c-\x1f\x85]+|www.[^\p{Z}\x09-\x0d\x1c-\x1f\x85]+', '', 'g'), '\[.*?\]\(.*?\)', '', 'g'), '[\p{Z}\x09-\x0d\x1c-\x1f\x85]+', ' ', 'g')), '[^\p{Z}\x09-\x0d\x1c-\x1f\x85]+'), lambda x: NOT list_contains(s.stops, lower(x))), ' '), '') AS clean_text
FROM raw_posts, s
