-- Per UTC day of writing: posts, late posts, nearest-rank p50 and p99 delay, max.
WITH recs AS (
  SELECT * FROM post_feed
  WHERE post_id IS NOT NULL AND created_at IS NOT NULL AND received_at IS NOT NULL
),
posts AS (
  SELECT DISTINCT ON (post_id) * FROM recs ORDER BY post_id, received_at
),
l AS (SELECT (created_at AT TIME ZONE 'UTC')::DATE AS day,
             epoch_us(received_at) - epoch_us(created_at) AS lat FROM posts),
r AS (SELECT day, lat, row_number() OVER (PARTITION BY day ORDER BY lat) AS rn, count(*) OVER (PARTITION BY day) AS n FROM l)
SELECT day, max(n) AS posts, count(*) FILTER (WHERE lat > 600000000) AS late_posts,
       min(lat) FILTER (WHERE rn >= ceil(n * 0.5)) AS p50_us,
       min(lat) FILTER (WHERE rn >= (n * 99 + 99) // 100) AS p99_us,
       max(lat) AS max_us
FROM r GROUP BY day
