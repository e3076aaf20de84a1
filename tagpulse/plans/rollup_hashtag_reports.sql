-- One total per hashtag over all report batches.
WITH p AS (
  SELECT report_path, line_no, string_split(line, chr(9))[1] AS hashtag,
         CASE WHEN regexp_full_match(trim(string_split(line, chr(9))[2], ' ' || chr(13) || chr(9) || chr(10)), '-?[0-9]+')
              THEN TRY_CAST(trim(string_split(line, chr(9))[2], ' ' || chr(13) || chr(9) || chr(10)) AS BIGINT) END AS total
  FROM hashtag_reports
),
k AS (SELECT lower(trim(hashtag)) AS hashtag, report_path, total FROM p WHERE total IS NOT NULL)
SELECT hashtag, sum(total)::BIGINT AS total, count(DISTINCT report_path) AS batches, count(*) AS lines
FROM k WHERE hashtag <> '' GROUP BY hashtag
