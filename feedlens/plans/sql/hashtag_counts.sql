SELECT hashtag, count(*) AS count FROM (SELECT unnest(regexp_extract_all(lower(coalesce(text, '')), '#([\p{L}\p{N}_]+)', 1)) AS hashtag FROM scored_posts WHERE created_utc_parsed IS NOT NULL) GROUP BY 1
