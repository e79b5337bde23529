SELECT post_id, sent_compound AS sentiment FROM scored_posts
