SELECT * FROM raw_posts
