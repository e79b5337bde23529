WITH parsed AS (SELECT *, trim(created_utc) AS t FROM raw_posts),
raw AS (SELECT *, CASE
  WHEN regexp_full_match(t, '[0-9]+(\.[0-9]+)?') AND length(t) < 30 AND CAST(t AS DECIMAL(38,6)) < 9.3e9
    THEN make_timestamp(CAST(round(CAST(t AS DECIMAL(38,6)) * 1000000) AS BIGINT))
  WHEN regexp_full_match(t, '[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}\.[0-9]{1,6}') THEN try_strptime(t, '%Y-%m-%d %H:%M:%S.%f')
  WHEN regexp_full_match(t, '[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}') THEN try_strptime(t, '%Y-%m-%d %H:%M:%S')
  WHEN regexp_full_match(t, '[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}:[0-9]{2}Z') THEN try_strptime(t, '%Y-%m-%dT%H:%M:%SZ') END AS ts FROM parsed),
both_kinds AS (
  SELECT platform, post_id, author, title, text, score, CASE WHEN NOT isnan(created_utc) AND abs(created_utc) < 9.3e9
    THEN make_timestamp(CAST(created_utc * 1000000 AS BIGINT)) END AS ts, num_comments, 1 AS kept, _id, NULL AS t FROM stored_posts
  UNION ALL SELECT platform, post_id, author, title, text, score, ts, num_comments, 0, NULL, created_utc FROM raw)
SELECT platform, post_id, author, coalesce(title, '') AS title, coalesce(text, '') AS text, score,
       CASE WHEN year(ts) BETWEEN 1677 AND 2262 THEN ts END AS created_utc, num_comments
FROM both_kinds QUALIFY row_number() OVER (PARTITION BY post_id ORDER BY num_comments DESC NULLS LAST, score DESC NULLS LAST, kept DESC,
  _id DESC NULLS LAST, text DESC NULLS LAST, t DESC NULLS LAST, title DESC NULLS LAST, author DESC NULLS LAST, platform DESC NULLS LAST) = 1
