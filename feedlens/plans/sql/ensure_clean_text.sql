SELECT _id, coalesce(clean_text, '') AS clean_text FROM stored_posts
