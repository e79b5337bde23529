SELECT _id, platform, post_id, author, coalesce(title, '') AS title, text, coalesce(score, 0) AS score, created_utc,
       coalesce(num_comments, 0) AS num_comments, coalesce(clean_text, '') AS clean_text, upvote_ratio FROM stored_posts
