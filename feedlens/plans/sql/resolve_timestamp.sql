SELECT post_id, created_utc_parsed AS created_at FROM scored_posts
