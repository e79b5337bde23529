WITH a AS (SELECT post_id, list_transform(embedding[1:8], lambda x: abs(CAST(x AS DOUBLE))) AS a FROM post_vectors),
m AS (SELECT post_id, CASE WHEN list_sum(a) > 0 THEN list_transform(a, lambda x: x / list_sum(a)) ELSE [0.125, 0.125, 0.125, 0.125, 0.125, 0.125, 0.125, 0.125] END AS m FROM a)
SELECT post_id, CAST(list_position(m, list_max(m)) - 1 AS INTEGER) AS dominant_topic, list_max(m) AS topic_confidence FROM m
