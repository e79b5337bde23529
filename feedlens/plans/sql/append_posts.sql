SELECT *, CAST(created_utc AS DATE) AS date FROM (SELECT 'Reddit' AS platform, id AS post_id, author, title, selftext AS text, score, CASE WHEN created_utc IS NOT NULL AND NOT isnan(created_utc) AND abs(created_utc) < 9.3e9 AND year(make_timestamp(CAST(created_utc * 1000000 AS BIGINT))) BETWEEN 1677 AND 2262 THEN make_timestamp(CAST(created_utc * 1000000 AS BIGINT)) END AS created_utc, num_comments, feed FROM submissions)
