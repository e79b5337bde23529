SELECT _id, trim(regexp_replace(regexp_replace(regexp_replace(coalesce(text, ''), 'http[^\p{Z}\x09-\x0d\x1c-\x1f\x85]+', '', 'g'), '\[.*?\]\(.*?\)', '', 'g'), '[\p{Z}\x09-\x0d\x1c-\x1f\x85]+', ' ', 'g')) AS clean_text FROM stored_posts
