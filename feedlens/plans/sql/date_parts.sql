SELECT post_id, CAST(created_utc_parsed AS DATE) AS date, CAST(hour(created_utc_parsed) AS INTEGER) AS hour FROM scored_posts
