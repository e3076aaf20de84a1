-- Normalised track-list rows with raw counts, respelled flag, catalogue membership.
WITH n AS (SELECT list_name, CASE WHEN starts_with(lower(trim(hashtag)), '#') THEN lower(trim(hashtag)) ELSE '#' || lower(trim(hashtag)) END AS norm, hashtag AS raw FROM watch_tags),
g AS (SELECT list_name, norm AS hashtag, count(*) AS raw_rows, bool_or(raw <> norm) AS respelled FROM n GROUP BY 1, 2),
c AS (SELECT DISTINCT CASE WHEN starts_with(lower(trim(hashtag)), '#') THEN lower(trim(hashtag)) ELSE '#' || lower(trim(hashtag)) END AS hashtag FROM topic_tags)
SELECT list_name, hashtag, raw_rows, respelled, hashtag IN (SELECT hashtag FROM c) AS in_catalogue FROM g
