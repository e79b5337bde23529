WITH listed AS (SELECT DISTINCT feed, id AS post_id FROM submissions),
scores AS (SELECT DISTINCT post_id, created_utc_parsed, sent_compound FROM scored_posts WHERE created_utc_parsed IS NOT NULL)
SELECT feed, CAST(created_utc_parsed AS DATE) AS date, avg(sent_compound) AS mean_sentiment, count(*) AS count
FROM listed JOIN scores USING (post_id) WHERE post_id IN (SELECT post_id FROM stored_posts) GROUP BY ALL
