WITH e AS (SELECT coalesce(author, 'unknown') AS src, unnest(regexp_extract_all(coalesce(text, ''), '@([A-Za-z0-9_]+)', 1)) AS dst FROM scored_posts), g AS (SELECT DISTINCT src, dst FROM e),
d AS (SELECT u AS user, count(*) AS deg FROM (SELECT src AS u FROM g UNION ALL SELECT dst FROM g) GROUP BY 1),
n AS (SELECT count(*) AS n FROM d)
SELECT user, CASE WHEN n.n <= 1 THEN 1.0 ELSE deg / (n.n - 1) END AS centrality FROM d, n
