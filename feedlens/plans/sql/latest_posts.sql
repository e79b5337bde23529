SELECT * EXCLUDE (_id) FROM (SELECT CAST(row_number() OVER (ORDER BY created_utc DESC NULLS LAST, post_id, _id) AS INTEGER) AS rank, *
       FROM stored_posts) WHERE rank <= 500
