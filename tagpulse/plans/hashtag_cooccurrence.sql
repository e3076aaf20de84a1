-- Posts carrying each unordered pair of distinct tags.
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
pt AS (SELECT DISTINCT post_id, hashtag FROM occ)
SELECT a.hashtag AS tag_a, b.hashtag AS tag_b, count(*) AS posts
FROM pt a JOIN pt b ON a.post_id = b.post_id AND a.hashtag < b.hashtag
GROUP BY 1, 2
