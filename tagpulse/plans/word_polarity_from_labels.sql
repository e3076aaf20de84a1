-- Per frequent token of clearly labelled posts: posts by side, log odds, lexicon score.
WITH recs AS (
  SELECT * FROM post_feed
  WHERE post_id IS NOT NULL AND created_at IS NOT NULL AND received_at IS NOT NULL
),
posts AS (
  SELECT DISTINCT ON (post_id) * FROM recs ORDER BY post_id, received_at
),
lab AS (SELECT DISTINCT post_id, annotator_id, label FROM post_labels WHERE label IS NOT NULL),
votes AS (SELECT post_id, label, count(*) AS v FROM lab GROUP BY 1, 2),
cons AS (
  SELECT post_id, sum(v)::BIGINT AS annotators, max(v) AS top,
         CASE WHEN count(*) FILTER (WHERE v = (SELECT max(v2.v) FROM votes v2 WHERE v2.post_id = votes.post_id)) = 1
              THEN arg_max(label, v) END AS consensus
  FROM votes GROUP BY post_id
),
cleaned AS (
  SELECT post_id,
         trim(regexp_replace(regexp_replace(text, '[A-Za-z]+://[^ \t\r\n]+|@[A-Za-z0-9_]+|[^0-9A-Za-z]', ' ', 'g'), ' +', ' ', 'g')) AS clean
  FROM posts
),
pt AS (SELECT DISTINCT post_id, unnest(regexp_extract_all(lower(clean), '[a-z0-9]+')) AS token FROM cleaned),
j AS (SELECT pt.token, c.consensus FROM pt JOIN cons c USING (post_id) WHERE c.consensus IN (1, -1)),
g AS (SELECT token, count(*) FILTER (WHERE consensus = 1) AS pos_posts, count(*) FILTER (WHERE consensus = -1) AS neg_posts FROM j GROUP BY token)
SELECT g.token, pos_posts, neg_posts, ln((pos_posts + 1)::DOUBLE / (neg_posts + 1)) AS log_odds, l.score AS lexicon_score
FROM g LEFT JOIN lexicon_words l ON l.word = g.token WHERE pos_posts + neg_posts >= 20
