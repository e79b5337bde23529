WITH v AS (SELECT DISTINCT created_utc AS value FROM raw_posts WHERE created_utc IS NOT NULL),
p AS (SELECT value, CASE
  WHEN regexp_full_match(trim(value), '[0-9]+(\.[0-9]+)?') AND length(trim(value)) < 30 AND CAST(trim(value) AS DECIMAL(38,6)) < 9.3e9
    THEN make_timestamp(CAST(round(CAST(trim(value) AS DECIMAL(38,6)) * 1000000) AS BIGINT))
  WHEN regexp_full_match(trim(value), '[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}\.[0-9]{1,6}') THEN try_strptime(trim(value), '%Y-%m-%d %H:%M:%S.%f')
  WHEN regexp_full_match(trim(value), '[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}') THEN try_strptime(trim(value), '%Y-%m-%d %H:%M:%S')
  WHEN regexp_full_match(trim(value), '[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}:[0-9]{2}Z') THEN try_strptime(trim(value), '%Y-%m-%dT%H:%M:%SZ')
  END AS parsed FROM v)
SELECT value, CASE WHEN year(parsed) BETWEEN 1677 AND 2262 THEN parsed END AS parsed FROM p
