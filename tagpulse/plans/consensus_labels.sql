-- One consensus label per labelled post and annotator agreement.
WITH lab AS (SELECT DISTINCT post_id, annotator_id, label FROM post_labels WHERE label IS NOT NULL),
votes AS (SELECT post_id, label, count(*) AS v FROM lab GROUP BY 1, 2),
cons AS (
  SELECT post_id, sum(v)::BIGINT AS annotators, max(v) AS top,
         CASE WHEN count(*) FILTER (WHERE v = (SELECT max(v2.v) FROM votes v2 WHERE v2.post_id = votes.post_id)) = 1
              THEN arg_max(label, v) END AS consensus
  FROM votes GROUP BY post_id
)
SELECT post_id, annotators, consensus, top::DOUBLE / annotators AS agreement FROM cons
