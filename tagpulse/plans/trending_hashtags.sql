-- Per hour: the ten tags with the highest rise over their previous-day average.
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
hourly AS (
  SELECT hashtag, time_bucket(INTERVAL 1 HOUR, created_at) AS h, count(*) AS c FROM occ GROUP BY 1, 2
),
withbase AS (
  SELECT a.hashtag, a.h, a.c,
         coalesce((SELECT sum(b.c) FROM hourly b WHERE b.hashtag = a.hashtag
                   AND b.h >= a.h - INTERVAL 24 HOUR AND b.h < a.h), 0)::DOUBLE / 24 AS base
  FROM hourly a
),
cand AS (SELECT *, c / (base + 1) AS score FROM withbase WHERE c >= 5),
r AS (SELECT *, row_number() OVER (PARTITION BY h ORDER BY score DESC, hashtag) AS rank FROM cand)
SELECT h AS hour_start, rank::INTEGER AS rank, hashtag, c AS occurrences, base AS baseline, score
FROM r WHERE rank <= 10
