WITH s AS (SELECT (SELECT list(lower(word)) FROM stop_words WHERE list_name = 'vectorizing') AS stops),
w AS (SELECT _id, list_filter(regexp_extract_all(lower(coalesce(text, '')), '[\p{L}\p{N}_]{2,}'), lambda x: NOT list_contains(s.stops, x)) AS w FROM stored_posts, s)
SELECT _id, list_concat(w, list_transform(range(1, len(w)), lambda i: w[i] || ' ' || w[i + 1])) AS terms FROM w
