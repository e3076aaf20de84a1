-- One histogram and share set per topic over all sentiment reports.
WITH b AS (
  SELECT report_path, line_no, string_split(line, chr(9))[1] AS topic,
         CASE WHEN strpos(line, chr(9)) > 0 THEN substr(line, strpos(line, chr(9)) + 1) END AS body
  FROM sentiment_reports
),
m AS (
  SELECT *, regexp_extract(body, '^ *\[ *(-?[0-9]+) *, *\[([-0-9, ]*)\] *\] *$', ['total', 'inner']) AS g
  FROM b
),
v AS (
  SELECT report_path, line_no, topic, g.total AS t, g.inner AS i,
         regexp_full_match(coalesce(body, ''), ' *\[ *(-?[0-9]+) *, *\[([-0-9, ]*)\] *\] *')
         AND (trim(g.inner) = '' OR list_bool_and(list_transform(string_split(g.inner, ','), lambda x: regexp_full_match(x, ' *-?[0-9]+ *')))) AS ok
  FROM m
),
p AS (
  SELECT report_path, line_no, topic,
         CASE WHEN ok THEN TRY_CAST(t AS BIGINT) END AS total,
         CASE WHEN ok THEN CASE WHEN trim(i) = '' THEN []::INTEGER[] ELSE list_transform(string_split(i, ','), lambda x: TRY_CAST(trim(x) AS INTEGER)) END END AS labels
  FROM v
),
c AS (
  SELECT lower(trim(topic)) AS topic, total, len(labels) AS n,
         len(list_filter(labels, lambda x: x = -1)) AS neg, len(list_filter(labels, lambda x: x = 0)) AS neu,
         len(list_filter(labels, lambda x: x = 1)) AS pos
  FROM p WHERE labels IS NOT NULL
),
g AS (
  SELECT topic, sum(total)::BIGINT AS stated_total, sum(n)::BIGINT AS labels, sum(neg)::BIGINT AS negative,
         sum(neu)::BIGINT AS neutral, sum(pos)::BIGINT AS positive
  FROM c GROUP BY topic
)
SELECT topic, stated_total, labels, negative, neutral, positive, labels - negative - neutral - positive AS other,
       CASE WHEN stated_total <> 0 THEN negative::DOUBLE / stated_total END AS negative_share,
       CASE WHEN stated_total <> 0 THEN neutral::DOUBLE / stated_total END AS neutral_share,
       CASE WHEN stated_total <> 0 THEN positive::DOUBLE / stated_total END AS positive_share
FROM g
