SELECT _id, CAST(length(coalesce(text, '')) AS BIGINT) AS text_length, CAST(len(regexp_extract_all(coalesce(text, ''), '[^\p{Z}\x09-\x0d\x1c-\x1f\x85]+')) AS BIGINT) AS word_count,
       CASE WHEN len(regexp_extract_all(coalesce(text, ''), '[^\p{Z}\x09-\x0d\x1c-\x1f\x85]+')) = 0 THEN 0.0 ELSE length(regexp_replace(coalesce(text, ''), '[\p{Z}\x09-\x0d\x1c-\x1f\x85]', '', 'g')) / len(regexp_extract_all(coalesce(text, ''), '[^\p{Z}\x09-\x0d\x1c-\x1f\x85]+')) END AS avg_word_len
FROM stored_posts
