-- The ten largest hashtag counts of each landed file.
WITH w AS (
  SELECT *, CASE WHEN strpos(line, chr(9)) > 0 THEN substr(line, 1, strpos(line, chr(9)) - 1) ELSE line END AS hashtag
  FROM tagged_lines WHERE feed = 'watch_a'
),
c AS (SELECT landed_file, hashtag, count(*) AS total FROM w GROUP BY 1, 2),
r AS (SELECT *, row_number() OVER (PARTITION BY landed_file ORDER BY total DESC, hashtag) AS rank FROM c)
SELECT landed_file, rank::INTEGER AS rank, hashtag, total FROM r WHERE rank <= 10
