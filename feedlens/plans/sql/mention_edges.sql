SELECT coalesce(author, 'unknown') AS src, unnest(regexp_extract_all(coalesce(text, ''), '@([A-Za-z0-9_]+)', 1)) AS dst FROM scored_posts
