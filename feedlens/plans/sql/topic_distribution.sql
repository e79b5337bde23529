SELECT dominant_topic, count(*) AS count FROM scored_posts WHERE created_utc_parsed IS NOT NULL AND dominant_topic IS NOT NULL GROUP BY 1
