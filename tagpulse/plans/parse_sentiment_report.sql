-- Typed rows of every sentiment report line, every label kept.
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
)
SELECT * FROM p
