-- Normalised catalogue rows with raw counts and respelled / shared flags.
WITH n AS (SELECT trim(topic) AS topic, CASE WHEN starts_with(lower(trim(hashtag)), '#') THEN lower(trim(hashtag)) ELSE '#' || lower(trim(hashtag)) END AS norm, hashtag AS raw FROM topic_tags),
g AS (SELECT topic, norm AS hashtag, count(*) AS raw_rows, bool_or(raw <> norm) AS respelled FROM n GROUP BY 1, 2),
s AS (SELECT hashtag, count(*) AS topics FROM g GROUP BY 1)
SELECT g.topic, g.hashtag, g.raw_rows, g.respelled, s.topics > 1 AS shared FROM g JOIN s USING (hashtag)
