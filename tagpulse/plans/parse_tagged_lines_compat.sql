-- Relayed lines split the older way: text stops at a second tab.
SELECT line_id, feed, string_split(line, chr(9))[1] AS hashtag,
       CASE WHEN strpos(line, chr(9)) > 0 THEN string_split(line, chr(9))[2] END AS text
FROM tagged_lines
