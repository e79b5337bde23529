WITH polls AS (SELECT feed, id, fetched_at, max(score) AS s, max(num_comments) AS c FROM submissions GROUP BY ALL)
SELECT feed, id AS post_id, count(*) AS polls, min(fetched_at) AS first_seen, max(fetched_at) AS last_seen,
       last(s ORDER BY fetched_at) FILTER (s IS NOT NULL) - first(s ORDER BY fetched_at) FILTER (s IS NOT NULL) AS score_gain,
       last(c ORDER BY fetched_at) FILTER (c IS NOT NULL) - first(c ORDER BY fetched_at) FILTER (c IS NOT NULL) AS comments_gain
FROM polls GROUP BY feed, id
