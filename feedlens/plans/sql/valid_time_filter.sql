SELECT * FROM scored_posts WHERE created_utc_parsed IS NOT NULL
