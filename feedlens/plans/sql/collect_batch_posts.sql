WITH l AS (SELECT * EXCLUDE (rn) FROM (SELECT *, row_number() OVER (PARTITION BY feed, id ORDER BY fetched_at DESC, score DESC NULLS LAST, num_comments DESC NULLS LAST) AS rn
  FROM submissions WHERE listing = 'hot' AND feed IN ('marketing', 'socialmedia')) WHERE rn = 1),
r AS (SELECT *, row_number() OVER (PARTITION BY feed ORDER BY score DESC NULLS LAST, id) AS rk FROM l)
SELECT 'Reddit' AS platform, id AS post_id, author, title, selftext AS text, score, CASE WHEN created_utc IS NOT NULL AND NOT isnan(created_utc) AND abs(created_utc) < 9.3e9 AND year(make_timestamp(CAST(created_utc * 1000000 AS BIGINT))) BETWEEN 1677 AND 2262 THEN make_timestamp(CAST(created_utc * 1000000 AS BIGINT)) END AS created_utc, num_comments, feed
FROM r WHERE rk <= 100
