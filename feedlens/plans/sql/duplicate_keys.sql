SELECT post_id, count(*) AS n FROM stored_posts GROUP BY 1 HAVING count(*) > 1
