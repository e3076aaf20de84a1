"""Inputs shared by the jobs: loaded tables and the scored topic matches.

Every job reads whole tables from a folder; nothing here samples or caps.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tagpulse.operators.joins import collect_if_small
from tagpulse.operators.posts import (
    distinct_posts,
    normalized_tags,
    post_tags,
    spread_for_cpu,
    tag_occurrences,
    valid_records,
)
from tagpulse.operators.sentiment import lexicon_pairs, score_texts_with_join, score_texts_with_map
from tagpulse.operators.topics import catalogue_tags, match_topics, normalized_catalogue, track_list
from tagpulse.sinks.versions import read_version
from tagpulse.sources.tables import read_table

SCORE_COLUMNS = ("hit_sum", "hits", "negated_hits", "polarity", "label")
# Catalogues of up to this many hashtags are looked up while scanning the feed.
SCAN_TAG_LIMIT = 10_000
# Session setting: the folder of a published catalogue, which jobs then read in place of the raw tables.
CATALOGUE_CONF = "spark.tagpulse.catalogue"
PUBLISHED_TOPICS, PUBLISHED_LISTS = "topics", "watch_lists"


def feed(spark: SparkSession, tables: str) -> DataFrame:
    return read_table(spark, tables, "post_feed")


def feed_for_text(spark: SparkSession, tables: str) -> DataFrame:
    """The feed, spread over the cores when it arrives in too few splits for text work."""
    return spread_for_cpu(feed(spark, tables))


def catalogue(spark: SparkSession, tables: str) -> DataFrame:
    published = spark.conf.get(CATALOGUE_CONF, None)
    if published:
        return read_version(spark, f"{published}/{PUBLISHED_TOPICS}").select("topic", "hashtag").dropna().distinct()
    return normalized_catalogue(read_table(spark, tables, "topic_tags"))


def tracked(spark: SparkSession, tables: str, list_name: str | None = "watch_a") -> DataFrame:
    published = spark.conf.get(CATALOGUE_CONF, None)
    if published:
        rows = read_version(spark, f"{published}/{PUBLISHED_LISTS}")
        return (rows if list_name is None else rows.filter(F.col("list_name") == list_name)).select("hashtag").dropna().distinct()
    return track_list(read_table(spark, tables, "watch_tags"), list_name)


def lexicon(spark: SparkSession, tables: str) -> DataFrame:
    return read_table(spark, tables, "lexicon_words")


def score_records(records: DataFrame, lex: DataFrame, key: Sequence[str],
                  text_col: str = "text") -> DataFrame:
    """Score text per row and drop the text.

    With a small lexicon (the usual case) rows are scored where they are,
    before any shuffle. With a large lexicon rows must be unique on ``key``
    and are scored by the join strategy.
    """
    pairs = lexicon_pairs(lex)
    if pairs is not None:
        return score_texts_with_map(records, pairs, text_col).drop(text_col)
    return score_texts_with_join(records, lex, key, text_col).drop(text_col)


def scored_posts(feed_df: DataFrame, lex: DataFrame, carry: Sequence[str] = ()) -> DataFrame:
    """One row per post: ``carry`` and the scores of its first delivery's text.

    With a small lexicon each record is scored before the deduplicating
    shuffle, which then moves only ids and numbers; otherwise the first
    deliveries are found first and their text scored by joining tokens.
    """
    records = valid_records(feed_df).select("post_id", "received_at", "text", *carry)
    pairs = lexicon_pairs(lex)
    if pairs is not None:
        scored = score_texts_with_map(records, pairs, "text").drop("text")
        return distinct_posts(scored, [*carry, *SCORE_COLUMNS])
    firsts = distinct_posts(records, [*carry, "text"])
    return score_texts_with_join(firsts, lex, ["post_id"], "text").drop("text")


def without_unmatched(records: DataFrame, cat: DataFrame) -> DataFrame:
    """Records with null ``text`` and ``hashtags`` where no hashtag is in the catalogue.

    The records themselves stay, so a post whose first delivery matches
    nothing is not mistaken for a later delivery. With a catalogue too large
    to look up here nothing changes; the join that follows does the work.
    """
    tags = collect_if_small(catalogue_tags(cat), SCAN_TAG_LIMIT)
    if tags is None:
        return records
    listed = F.exists("hashtags", lambda tag: tag.isin([r[0] for r in tags]))
    return records.withColumn("_listed", listed).withColumns(
        {c: F.when(F.col("_listed"), F.col(c)) for c in ("text", "hashtags")}).drop("_listed")


def scored_matches(feed_df: DataFrame, cat: DataFrame, lex: DataFrame,
                   carry: Sequence[str] = ("created_at", "author_id")) -> DataFrame:
    """One row per (post, tag position, topic) match with the post's scores.

    Columns: post_id, tag_pos, topic, hashtag, ``carry``, hit_sum, hits,
    negated_hits, polarity, label. Tags and scores come from each post's
    first delivery; the catalogue join runs after the deduplication, on
    one row per tag. Texts that can match no topic are not scored.
    """
    records = feed_df.withColumn("hashtags", normalized_tags("entities"))
    posts = scored_posts(without_unmatched(records, cat), lex, [*carry, "hashtags"])
    occ = tag_occurrences(posts, carry=[*carry, *SCORE_COLUMNS])
    return match_topics(occ, cat)


def matches(feed_df: DataFrame, cat: DataFrame, carry: Sequence[str] = ("created_at", "author_id")) -> DataFrame:
    """One row per (post, tag position, topic) match, without scores."""
    occ = tag_occurrences(post_tags(feed_df, carry), carry=list(carry))
    return match_topics(occ, cat)
