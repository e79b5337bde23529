WITH u AS (SELECT * EXCLUDE (rn) FROM (SELECT *, row_number() OVER (PARTITION BY post_id ORDER BY computed_at DESC, num_comments DESC, score DESC) AS rn
  FROM feature_updates) WHERE rn = 1)
SELECT coalesce(u.post_id, f.post_id) AS post_id,
  CASE WHEN u.post_id IS NOT NULL THEN u.sent_compound ELSE f.sent_compound END AS sent_compound,
  CASE WHEN u.post_id IS NOT NULL THEN u.engagement_norm ELSE f.engagement_norm END AS engagement_norm,
  CASE WHEN u.post_id IS NOT NULL THEN u.dominant_topic ELSE f.dominant_topic END AS dominant_topic,
  CASE WHEN u.post_id IS NOT NULL THEN u.text_length ELSE f.text_length END AS text_length,
  f.review_flag, f.updated_at, u.score, u.num_comments, u.computed_at
FROM feature_store f FULL OUTER JOIN u ON f.post_id = u.post_id
