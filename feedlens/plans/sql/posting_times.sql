WITH usable AS (SELECT *, CASE WHEN NOT isnan(created_utc) AND abs(created_utc) < 9.3e9 THEN make_timestamp(CAST(created_utc * 1000000 AS BIGINT)) END AS ts FROM submissions),
posts AS (SELECT feed, id, coalesce(max(score), 0) AS s, coalesce(max(num_comments), 0) AS c,
  max(ts) FILTER (year(ts) BETWEEN 1677 AND 2262) AS created FROM usable GROUP BY feed, id)
SELECT feed, CAST(isodow(created) AS INTEGER) AS weekday, CAST(hour(created) AS INTEGER) AS hour, count(*) AS posts,
       avg(CASE WHEN s > -1 AND c > -1 THEN 0.6 * ln(1 + s) + 0.4 * ln(1 + c) END) AS mean_engagement
FROM posts WHERE created IS NOT NULL GROUP BY ALL
