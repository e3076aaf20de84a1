-- Per topic: matches by post label, with shares.
WITH recs AS (
  SELECT * FROM post_feed
  WHERE post_id IS NOT NULL AND created_at IS NOT NULL AND received_at IS NOT NULL
),
posts AS (
  SELECT DISTINCT ON (post_id) * FROM recs ORDER BY post_id, received_at
),
occ AS (
  SELECT post_id, created_at, author_id, repost_of, i - 1 AS tag_pos,
         '#' || lower(entities.hashtags[i].text) AS hashtag
  FROM (SELECT *, unnest(range(1, coalesce(len(entities.hashtags), 0) + 1)) AS i
        FROM posts WHERE entities IS NOT NULL)
  WHERE entities.hashtags[i].text IS NOT NULL
),
cat AS (
  SELECT DISTINCT trim(topic) AS topic,
         CASE WHEN starts_with(lower(trim(hashtag)), '#') THEN lower(trim(hashtag))
              ELSE '#' || lower(trim(hashtag)) END AS hashtag
  FROM topic_tags
),
m AS (
  SELECT occ.post_id, occ.tag_pos, cat.topic, occ.hashtag, occ.created_at, occ.author_id, occ.repost_of
  FROM occ JOIN cat ON cat.hashtag = occ.hashtag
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
sm AS (
  SELECT m.*, s.hit_sum, s.hits, s.negated_hits, s.polarity, s.label
  FROM m JOIN scored s ON s.k = m.post_id
),
tp AS (
  SELECT DISTINCT topic, post_id, hit_sum, hits, negated_hits, polarity, label FROM sm
),
agg AS (SELECT topic, count(*) AS total, count(*) FILTER (WHERE label = -1) AS negative,
         count(*) FILTER (WHERE label = 0) AS neutral, count(*) FILTER (WHERE label = 1) AS positive FROM sm GROUP BY topic)
SELECT topic, total, negative, neutral, positive,
       negative::DOUBLE / total AS negative_share, neutral::DOUBLE / total AS neutral_share,
       positive::DOUBLE / total AS positive_share
FROM agg
