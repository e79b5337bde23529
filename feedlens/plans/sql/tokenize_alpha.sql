SELECT _id, list_filter(regexp_extract_all(lower(coalesce(text, '')), '[\p{L}\p{Nl}\p{No}_]+'),
       lambda x: length(x) BETWEEN 2 AND 15 AND NOT starts_with(x, '_')) AS tokens FROM stored_posts
