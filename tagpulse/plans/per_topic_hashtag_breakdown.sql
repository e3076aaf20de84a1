-- Per topic and catalogue tag: matches and distinct posts.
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
)
SELECT topic, hashtag, count(*) AS occurrences, count(DISTINCT post_id) AS posts FROM m GROUP BY 1, 2
