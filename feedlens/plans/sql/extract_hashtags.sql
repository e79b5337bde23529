SELECT post_id, regexp_extract_all(lower(coalesce(text, '')), '#([\p{L}\p{N}_]+)', 1) AS hashtags FROM scored_posts
