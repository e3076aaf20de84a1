-- Hours where a tracked tag occurs at least 20 times and over 3x its trailing mean.
WITH recs AS (
  SELECT * FROM post_feed
  WHERE post_id IS NOT NULL AND created_at IS NOT NULL AND received_at IS NOT NULL
),
posts AS (
  SELECT DISTINCT ON (post_id) * FROM recs ORDER BY post_id, received_at
),
track AS (
  SELECT DISTINCT CASE WHEN starts_with(lower(trim(hashtag)), '#') THEN lower(trim(hashtag))
                       ELSE '#' || lower(trim(hashtag)) END AS hashtag
  FROM watch_tags 
),
occ0 AS (
  SELECT post_id, created_at, '#' || lower(entities.hashtags[i].text) AS hashtag
  FROM (SELECT *, unnest(range(1, coalesce(len(entities.hashtags), 0) + 1)) AS i FROM posts WHERE entities IS NOT NULL)
),
occ AS (SELECT * FROM occ0 WHERE hashtag IN (SELECT hashtag FROM track)),
hourly AS (
  SELECT hashtag, time_bucket(INTERVAL 1 HOUR, created_at) AS h, count(*) AS c FROM occ GROUP BY 1, 2
),
withbase AS (
  SELECT a.hashtag, a.h, a.c,
         coalesce((SELECT sum(b.c) FROM hourly b WHERE b.hashtag = a.hashtag
                   AND b.h >= a.h - INTERVAL 24 HOUR AND b.h < a.h), 0)::DOUBLE / 24 AS base
  FROM hourly a
)
SELECT h AS hour_start, hashtag, c AS occurrences, base AS trailing_mean
FROM withbase WHERE c >= 20 AND c > 3 * base
