-- Per annotator: labelled, skipped, compared posts and agreement with the consensus.
WITH lab AS (SELECT DISTINCT post_id, annotator_id, label FROM post_labels WHERE label IS NOT NULL),
votes AS (SELECT post_id, label, count(*) AS v FROM lab GROUP BY 1, 2),
cons AS (
  SELECT post_id, sum(v)::BIGINT AS annotators, max(v) AS top,
         CASE WHEN count(*) FILTER (WHERE v = (SELECT max(v2.v) FROM votes v2 WHERE v2.post_id = votes.post_id)) = 1
              THEN arg_max(label, v) END AS consensus
  FROM votes GROUP BY post_id
),
raw AS (SELECT DISTINCT post_id, annotator_id, label FROM post_labels),
c2 AS (SELECT * FROM cons WHERE annotators >= 2 AND consensus IS NOT NULL),
a AS (
  SELECT r.annotator_id,
         count(DISTINCT r.post_id) FILTER (WHERE r.label IS NOT NULL) AS labeled,
         count(DISTINCT r.post_id) FILTER (WHERE r.label IS NULL) AS skipped,
         count(DISTINCT r.post_id) FILTER (WHERE r.label IS NOT NULL AND c2.post_id IS NOT NULL) AS compared,
         count(DISTINCT r.post_id) FILTER (WHERE r.label = c2.consensus) AS agree
  FROM raw r LEFT JOIN c2 ON c2.post_id = r.post_id GROUP BY r.annotator_id
)
SELECT annotator_id, labeled, skipped, compared, CASE WHEN compared > 0 THEN agree::DOUBLE / compared END AS agreement FROM a
