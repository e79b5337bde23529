SELECT * FROM (SELECT dominant_topic, CAST(row_number() OVER (PARTITION BY dominant_topic ORDER BY topic_confidence DESC NULLS LAST, post_id) AS INTEGER) AS rank,
       post_id, topic_confidence, text FROM scored_posts WHERE dominant_topic IS NOT NULL) WHERE rank <= 5
