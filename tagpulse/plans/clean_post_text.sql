-- Cleaned text of every post.
WITH recs AS (
  SELECT * FROM post_feed
  WHERE post_id IS NOT NULL AND created_at IS NOT NULL AND received_at IS NOT NULL
),
posts AS (
  SELECT DISTINCT ON (post_id) * FROM recs ORDER BY post_id, received_at
)
SELECT post_id,
       trim(regexp_replace(regexp_replace(text, '[A-Za-z]+://[^ \t\r\n]+|@[A-Za-z0-9_]+|[^0-9A-Za-z]', ' ', 'g'), ' +', ' ', 'g')) AS clean
FROM posts
