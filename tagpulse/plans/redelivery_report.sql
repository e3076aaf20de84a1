-- Per UTC day of writing: records, posts, redeliveries and exact copies.
WITH recs AS (
  SELECT * FROM post_feed
  WHERE post_id IS NOT NULL AND created_at IS NOT NULL AND received_at IS NOT NULL
),
d AS (SELECT (created_at AT TIME ZONE 'UTC')::DATE AS day, * FROM recs),
pp AS (SELECT day, post_id, count(*) AS n FROM d GROUP BY 1, 2),
dr AS (SELECT day, count(*) AS distinct_rows FROM (SELECT DISTINCT * FROM d) GROUP BY 1)
SELECT pp.day, sum(n)::BIGINT AS records, count(*) AS posts, count(*) FILTER (WHERE n > 1) AS redelivered_posts,
       (sum(n) - count(*))::BIGINT AS extra_records, (sum(n) - max(dr.distinct_rows))::BIGINT AS exact_copies
FROM pp JOIN dr USING (day) GROUP BY pp.day
