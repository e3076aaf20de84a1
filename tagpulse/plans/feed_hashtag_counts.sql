-- Occurrences of each tracked hashtag over the deduplicated feed.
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
track AS (
  SELECT DISTINCT CASE WHEN starts_with(lower(trim(hashtag)), '#') THEN lower(trim(hashtag))
                       ELSE '#' || lower(trim(hashtag)) END AS hashtag
  FROM watch_tags WHERE list_name = 'watch_a'
)
SELECT hashtag, count(*) AS total FROM occ WHERE hashtag IN (SELECT hashtag FROM track) GROUP BY hashtag
