-- Per tag: distinct posts and authors and the busiest author's part.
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
tp AS (SELECT DISTINCT hashtag, post_id, author_id FROM occ),
pa AS (SELECT hashtag, author_id, count(*) AS n FROM tp GROUP BY 1, 2)
SELECT hashtag, sum(n)::BIGINT AS posts, count(*) AS authors, max(n) AS top_author_posts,
       max(n)::DOUBLE / sum(n) AS top_author_share
FROM pa GROUP BY hashtag
