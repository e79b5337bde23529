WITH used AS (SELECT feed, id, fetched_at, unnest(list_distinct(regexp_extract_all(lower(selftext), '#([\p{L}\p{N}_]+)', 1))) AS hashtag FROM submissions),
firsts AS (SELECT feed, id, hashtag, min(fetched_at) AS first_seen FROM used GROUP BY ALL)
SELECT feed, date_trunc('hour', first_seen) AS hour, hashtag, count(*) AS posts FROM firsts GROUP BY ALL
