SELECT * EXCLUDE (rn) FROM (SELECT *, row_number() OVER (PARTITION BY post_id ORDER BY num_comments DESC NULLS LAST,
       score DESC NULLS LAST, _id DESC) AS rn FROM stored_posts) WHERE rn = 1
