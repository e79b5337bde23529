WITH pieces AS (
  SELECT coalesce(lang, 'und') AS lang, unnest(regexp_split_to_array(translate(coalesce(text, ''),
    'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'), '[.,;:!?\n\x0B\f\r]')) AS piece
  FROM documents),
words AS (SELECT lang, list_filter(regexp_split_to_array(piece, '[ \t]+'), lambda w: w <> '') AS w FROM pieces),
starts AS (SELECT lang, w, unnest(range(1, len(w) + 1)) AS i FROM words),
counted AS (
  SELECT lang, k, w[i:i + k - 1] AS p, count(*) AS f
  FROM starts, (VALUES (1), (2), (3)) AS sizes(k) WHERE i + k - 1 <= len(w) GROUP BY ALL),
totals AS (SELECT lang, sum(f)::BIGINT AS n FROM counted WHERE k = 1 GROUP BY lang),
cuts AS (
  SELECT c.lang, c.p, c.k, c.f AS a, x.k AS cut, x.f AS l, y.f AS r,
    (1000000 * c.f::HUGEINT * c.f // (x.f::HUGEINT * y.f))::BIGINT AS score
  FROM counted c
  JOIN counted x ON x.lang = c.lang AND x.k < c.k AND x.p = c.p[1:x.k]
  JOIN counted y ON y.lang = c.lang AND y.k = c.k - x.k AND y.p = c.p[x.k + 1:]
  WHERE c.k > 1 AND c.f >= 10),
best AS (SELECT * FROM cuts QUALIFY row_number() OVER (PARTITION BY lang, p ORDER BY score, cut) = 1),
around AS (
  SELECT lang, q, max(f) AS f FROM (
    SELECT lang, f, p[1:2] AS q FROM counted WHERE k = 3 AND f >= 10
    UNION ALL SELECT lang, f, p[2:3] FROM counted WHERE k = 3 AND f >= 10) GROUP BY lang, q),
ranked AS (
  SELECT b.lang, array_to_string(b.p, ' ') AS phrase, a, l, r, score,
    row_number() OVER (PARTITION BY b.lang ORDER BY score DESC, a DESC, array_to_string(b.p, ' ')) AS rank
  FROM best b LEFT JOIN around ON around.lang = b.lang AND around.q = b.p
  WHERE around.f IS NULL OR 100 * around.f < 50 * a)
SELECT lang, rank, phrase, a, l, r, n, score FROM ranked JOIN totals USING (lang) WHERE rank <= 2000
