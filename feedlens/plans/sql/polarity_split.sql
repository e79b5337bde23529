SELECT post_id, CASE WHEN sent_compound > 0.2 THEN 'positive' ELSE 'negative' END AS polarity
FROM scored_posts WHERE created_utc_parsed IS NOT NULL AND (sent_compound > 0.2 OR sent_compound < -0.2)
