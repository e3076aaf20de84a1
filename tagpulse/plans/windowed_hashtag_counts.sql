-- Watch-list lines per one-second arrival window and raw hashtag.
WITH w AS (
  SELECT *, CASE WHEN strpos(line, chr(9)) > 0 THEN substr(line, 1, strpos(line, chr(9)) - 1) ELSE line END AS hashtag
  FROM tagged_lines WHERE feed = 'watch_a'
)
SELECT time_bucket(INTERVAL 1 SECOND, arrived_at) AS window_start, hashtag, count(*) AS total
FROM w GROUP BY 1, 2
