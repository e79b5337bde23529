WITH d AS (SELECT CAST(created_utc_parsed AS DATE) AS date, avg(sent_compound) AS mean_sentiment, count(*) AS count FROM scored_posts WHERE created_utc_parsed IS NOT NULL GROUP BY 1)
SELECT date, avg(mean_sentiment) OVER (ORDER BY date ROWS BETWEEN 6 PRECEDING AND CURRENT ROW) AS rolling_mean FROM d
