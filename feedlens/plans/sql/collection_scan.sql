SELECT * EXCLUDE (_id) FROM stored_posts
