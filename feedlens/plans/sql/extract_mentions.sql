SELECT post_id, regexp_extract_all(coalesce(text, ''), '@([A-Za-z0-9_]+)', 1) AS mentions FROM scored_posts
