-- Per topic feed: lines by label over the whole table, with shares.
WITH tl AS (
  SELECT line_id, feed AS topic, landed_file, arrived_at,
         CASE WHEN strpos(line, chr(9)) > 0 THEN substr(line, strpos(line, chr(9)) + 1) END AS text
  FROM tagged_lines WHERE feed <> 'watch_a'
),
cleaned AS (
  SELECT line_id AS k,
         trim(regexp_replace(regexp_replace(text, '[A-Za-z]+://[^ \t\r\n]+|@[A-Za-z0-9_]+|[^0-9A-Za-z]', ' ', 'g'), ' +', ' ', 'g')) AS clean
  FROM tl
),
toks AS (
  SELECT k, coalesce(regexp_extract_all(lower(clean), '[a-z0-9]+'), []::VARCHAR[]) AS t FROM cleaned
),
tokpos AS (
  SELECT k, t, unnest(range(1, len(t) + 1)) AS i FROM toks
),
hits AS (
  SELECT p.k, p.t[p.i] AS word,
         coalesce(p.i > 1 AND p.t[p.i - 1] IN ('no', 'not', 'never'), false) AS neg,
         l.score
  FROM tokpos p JOIN lexicon_words l ON l.word = p.t[p.i]
),
scores AS (
  SELECT toks.k,
         coalesce(sum(CASE WHEN hits.neg THEN -hits.score ELSE 2 * hits.score END), 0)::BIGINT AS hit_sum,
         count(hits.score)::INTEGER AS hits,
         count(*) FILTER (WHERE hits.neg)::INTEGER AS negated_hits
  FROM toks LEFT JOIN hits ON hits.k = toks.k
  GROUP BY toks.k
),
scored AS (
  SELECT k, hit_sum, hits, negated_hits,
         CASE WHEN hits > 0 THEN hit_sum::DOUBLE / (2000.0 * hits) ELSE 0.0 END AS polarity,
         sign(CASE WHEN hits > 0 THEN hit_sum::DOUBLE / (2000.0 * hits) ELSE 0.0 END)::INTEGER AS label
  FROM scores
),
labelled AS (SELECT tl.*, s.label FROM tl JOIN scored s ON s.k = tl.line_id),
agg AS (SELECT topic, count(*) AS total, count(*) FILTER (WHERE label = -1) AS negative,
         count(*) FILTER (WHERE label = 0) AS neutral, count(*) FILTER (WHERE label = 1) AS positive FROM labelled GROUP BY topic)
SELECT topic, total, negative, neutral, positive,
       negative::DOUBLE / total AS negative_share, neutral::DOUBLE / total AS neutral_share,
       positive::DOUBLE / total AS positive_share
FROM agg
