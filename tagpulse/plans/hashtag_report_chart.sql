-- Readable bars plus the shared axis ceiling.
WITH p AS (
  SELECT report_path, line_no, string_split(line, chr(9))[1] AS hashtag,
         CASE WHEN regexp_full_match(trim(string_split(line, chr(9))[2], ' ' || chr(13) || chr(9) || chr(10)), '-?[0-9]+')
              THEN TRY_CAST(trim(string_split(line, chr(9))[2], ' ' || chr(13) || chr(9) || chr(10)) AS BIGINT) END AS total
  FROM hashtag_reports
),
k AS (SELECT * FROM p WHERE total IS NOT NULL)
SELECT report_path, line_no, hashtag, total, (SELECT max(total) FROM k) + 10 AS y_max FROM k
