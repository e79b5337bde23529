WITH l AS (SELECT * EXCLUDE (rn) FROM (SELECT *, row_number() OVER (PARTITION BY feed, id ORDER BY fetched_at DESC, score DESC NULLS LAST, num_comments DESC NULLS LAST) AS rn
  FROM submissions ) WHERE rn = 1),
t AS (SELECT feed, id, CASE WHEN created_utc IS NOT NULL AND NOT isnan(created_utc) AND abs(created_utc) < 9.3e9 AND year(make_timestamp(CAST(created_utc * 1000000 AS BIGINT))) BETWEEN 1677 AND 2262 THEN make_timestamp(CAST(created_utc * 1000000 AS BIGINT)) END AS ts, score, num_comments FROM l)
SELECT * FROM (SELECT feed, CAST(row_number() OVER (PARTITION BY feed ORDER BY ts DESC NULLS LAST, id) AS INTEGER) AS rank,
       id AS post_id, ts AS created_utc, score, num_comments FROM t) WHERE rank <= 50
