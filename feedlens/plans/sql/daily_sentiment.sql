SELECT CAST(created_utc_parsed AS DATE) AS date, avg(sent_compound) AS mean_sentiment, count(*) AS count FROM scored_posts WHERE created_utc_parsed IS NOT NULL GROUP BY 1
