WITH e AS (SELECT coalesce(author, 'unknown') AS src, unnest(regexp_extract_all(coalesce(text, ''), '@([A-Za-z0-9_]+)', 1)) AS dst FROM scored_posts), g AS (SELECT DISTINCT src, dst FROM e),
n AS (SELECT src AS u FROM g UNION SELECT dst FROM g)
SELECT (SELECT count(*) FROM n) AS nodes, (SELECT count(*) FROM g) AS edges,
       (SELECT count(*) FROM g WHERE src = dst) AS self_loops
