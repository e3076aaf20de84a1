-- Reason code of every relayed line (first failed check).
WITH t AS (
  SELECT *, CASE WHEN strpos(line, chr(9)) > 0 THEN substr(line, 1, strpos(line, chr(9)) - 1) ELSE line END AS tag
  FROM tagged_lines
)
SELECT line_id, feed, landed_file,
       CASE WHEN line = '' THEN 'empty'
            WHEN strpos(line, chr(9)) = 0 THEN 'no_tab'
            WHEN NOT regexp_full_match(tag, '#[^\s#]+') THEN 'bad_tag'
            WHEN tag <> lower(tag) THEN 'tag_case'
            WHEN len(string_split(line, chr(9))) > 2 THEN 'extra_tab'
            WHEN ends_with(line, chr(13)) THEN 'trailing_cr' END AS reason
FROM t
