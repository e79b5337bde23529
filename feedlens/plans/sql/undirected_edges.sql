WITH e AS (SELECT coalesce(author, 'unknown') AS src, unnest(regexp_extract_all(coalesce(text, ''), '@([A-Za-z0-9_]+)', 1)) AS dst FROM scored_posts), g AS (SELECT DISTINCT src, dst FROM e)
SELECT DISTINCT least(src, dst) AS u, greatest(src, dst) AS v FROM g
