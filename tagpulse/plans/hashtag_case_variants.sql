-- Per normalised tag: raw spellings, occurrences and the commonest spelling.
WITH recs AS (
  SELECT * FROM post_feed
  WHERE post_id IS NOT NULL AND created_at IS NOT NULL AND received_at IS NOT NULL
),
posts AS (
  SELECT DISTINCT ON (post_id) * FROM recs ORDER BY post_id, received_at
),
raw AS (
  SELECT entities.hashtags[i].text AS raw
  FROM (SELECT *, unnest(range(1, coalesce(len(entities.hashtags), 0) + 1)) AS i FROM posts WHERE entities IS NOT NULL)
  WHERE entities.hashtags[i].text IS NOT NULL
),
s AS (SELECT '#' || lower(raw) AS hashtag, raw, count(*) AS n FROM raw GROUP BY 1, 2),
r AS (SELECT *, row_number() OVER (PARTITION BY hashtag ORDER BY n DESC, raw) AS rk FROM s)
SELECT hashtag, count(*) AS variants, sum(n)::BIGINT AS occurrences, max(CASE WHEN rk = 1 THEN raw END) AS top_variant
FROM r GROUP BY hashtag
