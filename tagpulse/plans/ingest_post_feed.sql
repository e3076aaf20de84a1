-- The deduplicated posts table: first delivery of every post.
WITH recs AS (
  SELECT * FROM post_feed
  WHERE post_id IS NOT NULL AND created_at IS NOT NULL AND received_at IS NOT NULL
),
counts AS (SELECT post_id, count(*) AS deliveries FROM recs GROUP BY post_id),
firsts AS (SELECT DISTINCT ON (post_id) * FROM recs ORDER BY post_id, received_at)
SELECT f.post_id, f.created_at, f.received_at, f.author_id, f.text,
       list_transform(f.entities.hashtags, lambda h: '#' || lower(h.text)) AS hashtags,
       c.deliveries, f.repost_of IS NOT NULL AS is_repost
FROM firsts f JOIN counts c USING (post_id)
