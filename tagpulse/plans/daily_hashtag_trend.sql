-- Per UTC day and tag: occurrences, posts and authors.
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
)
SELECT (created_at AT TIME ZONE 'UTC')::DATE AS day, hashtag, count(*) AS occurrences,
       count(DISTINCT post_id) AS posts, count(DISTINCT author_id) AS authors
FROM occ GROUP BY 1, 2
