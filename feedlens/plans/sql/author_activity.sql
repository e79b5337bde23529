WITH posts AS (SELECT coalesce(author, 'unknown') AS author, coalesce(text, '') AS text, coalesce(score, 0) AS s, coalesce(num_comments, 0) AS c
  FROM stored_posts QUALIFY row_number() OVER (PARTITION BY post_id ORDER BY num_comments DESC NULLS LAST, score DESC NULLS LAST, _id DESC) = 1),
mentions AS (SELECT DISTINCT author, unnest(regexp_extract_all(text, '@([A-Za-z0-9_]+)', 1)) AS name FROM posts)
SELECT author, count(*) AS posts, avg(CASE WHEN s > -1 AND c > -1 THEN 0.6 * ln(1 + s) + 0.4 * ln(1 + c) END) AS mean_engagement,
       (SELECT count(*) FROM mentions m WHERE m.name = posts.author) AS in_degree,
       (SELECT count(*) FROM mentions m WHERE m.author = posts.author) AS out_degree
FROM posts GROUP BY author
