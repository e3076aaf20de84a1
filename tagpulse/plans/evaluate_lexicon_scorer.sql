-- Confusion counts of human consensus against the lexicon scorer.
WITH recs AS (
  SELECT * FROM post_feed
  WHERE post_id IS NOT NULL AND created_at IS NOT NULL AND received_at IS NOT NULL
),
posts AS (
  SELECT DISTINCT ON (post_id) * FROM recs ORDER BY post_id, received_at
),
cleaned AS (
  SELECT post_id AS k,
         trim(regexp_replace(regexp_replace(text, '[A-Za-z]+://[^ \t\r\n]+|@[A-Za-z0-9_]+|[^0-9A-Za-z]', ' ', 'g'), ' +', ' ', 'g')) AS clean
  FROM posts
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
lab AS (SELECT DISTINCT post_id, annotator_id, label FROM post_labels WHERE label IS NOT NULL),
votes AS (SELECT post_id, label, count(*) AS v FROM lab GROUP BY 1, 2),
cons AS (
  SELECT post_id, sum(v)::BIGINT AS annotators, max(v) AS top,
         CASE WHEN count(*) FILTER (WHERE v = (SELECT max(v2.v) FROM votes v2 WHERE v2.post_id = votes.post_id)) = 1
              THEN arg_max(label, v) END AS consensus
  FROM votes GROUP BY post_id
)
SELECT c.consensus AS human, s.label AS predicted, count(*) AS posts
FROM cons c JOIN scored s ON s.k = c.post_id WHERE c.consensus IS NOT NULL GROUP BY 1, 2
