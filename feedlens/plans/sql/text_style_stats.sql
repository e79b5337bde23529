SELECT _id, CAST(regexp_matches(coalesce(text, ''), 'http[^\p{Z}\x09-\x0d\x1c-\x1f\x85]') AS INTEGER) AS has_url,
       len(regexp_extract_all(coalesce(text, ''), '\p{Lu}')) / greatest(length(coalesce(text, '')), 1) AS uppercase_ratio,
       CAST(len(regexp_extract_all(coalesce(text, ''), '[^\p{L}\p{N}_\p{Z}\x09-\x0d\x1c-\x1f\x85]')) AS BIGINT) AS punctuation_count
FROM stored_posts
