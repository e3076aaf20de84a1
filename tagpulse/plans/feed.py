"""Whole-feed jobs: ingest, hashtag counts, topic sentiment, cleaning, scoring.

Each public function takes a SparkSession and the folder holding the tables
and returns the result DataFrame; nothing is collected.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tagpulse.functions.text import clean_text, clean_text_compat, flatten_newlines
from tagpulse.operators.joins import broadcast_if_small
from tagpulse.operators.posts import distinct_posts, ingest_posts, post_tags, tag_occurrences
from tagpulse.operators.sentiment import label_counts, score_with, with_shares
from tagpulse.operators.ranking import top_n_per_group
from tagpulse.operators.topics import filter_tracked, match_topics
from tagpulse.plans import common
from tagpulse.session import checkpoint_root


def ingest_post_feed(spark: SparkSession, tables: str) -> DataFrame:
    """The deduplicated posts table: first delivery of every post_id.

    Columns: post_id, created_at, received_at (first delivery), author_id,
    text (as delivered), hashtags (normalised entity tags, null without
    entities), deliveries (records of the post), is_repost.
    """
    return ingest_posts(common.feed(spark, tables))


def _tracked_occurrences(spark: SparkSession, tables: str, carry=("created_at",)) -> DataFrame:
    # Tags of each post's first delivery, exploded, then semi-joined with the
    # (size-checked, broadcast) track list.
    occ = tag_occurrences(post_tags(common.feed(spark, tables), carry), carry=list(carry))
    return filter_tracked(occ, common.tracked(spark, tables))


def feed_hashtag_counts(spark: SparkSession, tables: str) -> DataFrame:
    """Occurrences of each tracked hashtag over the deduplicated feed.

    Repeats within a post and reposts count; unseen tags get no row.
    """
    occ = _tracked_occurrences(spark, tables, carry=())
    return occ.groupBy("hashtag").agg(F.count(F.lit(1)).alias("total"))


def tracked_posts(spark: SparkSession, tables: str) -> DataFrame:
    """Posts carrying at least one tracked tag, once, with their tracked occurrence count."""
    occ = _tracked_occurrences(spark, tables, carry=("created_at",))
    return occ.groupBy("post_id").agg(F.min("created_at").alias("created_at"),
                                      F.count(F.lit(1)).cast("int").alias("matches"))


def feed_topic_sentiment(spark: SparkSession, tables: str) -> DataFrame:
    """Per topic: matches and their negative / neutral / positive counts and shares."""
    m = common.scored_matches(common.feed_for_text(spark, tables), common.catalogue(spark, tables),
                              common.lexicon(spark, tables), carry=())
    return with_shares(label_counts(m, ["topic"]))


def topic_match_rows(spark: SparkSession, tables: str) -> DataFrame:
    """One fact row per (post, tag position, topic) with time, author and label."""
    m = common.scored_matches(common.feed_for_text(spark, tables), common.catalogue(spark, tables),
                              common.lexicon(spark, tables), carry=("created_at", "author_id"))
    return m.select("post_id", "tag_pos", "topic", "hashtag", "created_at", "author_id", "label")


def clean_post_text(spark: SparkSession, tables: str) -> DataFrame:
    """Cleaned text of every post: ASCII letters, digits and single spaces only."""
    # Clean per record, then deduplicate: the shuffle carries the shorter text.
    records = common.feed_for_text(spark, tables).withColumn("clean", clean_text("text"))
    return distinct_posts(records, ["clean"])


def clean_post_text_compat(spark: SparkSession, tables: str) -> DataFrame:
    """Cleaned text of every post under the older cleaner's rules."""
    records = common.feed_for_text(spark, tables).withColumn("clean", clean_text_compat("text"))
    return distinct_posts(records, ["clean"])


def score_post_polarity(spark: SparkSession, tables: str) -> DataFrame:
    """Polarity, label and hit count of every post."""
    s = common.scored_posts(common.feed_for_text(spark, tables), common.lexicon(spark, tables))
    return s.select("post_id", "polarity", "label", "hits")


CAPTURE_SIZE = 10


def capture_matches(feed_df: DataFrame, cat: DataFrame, n: int = CAPTURE_SIZE) -> DataFrame:
    """Per topic, the first ``n`` matches by (created_at, post_id, tag_pos) as tagged lines.

    The per-topic cut is a window rank with a partial group limit before the
    shuffle, so a topic holding most matches still moves only ``n`` rows per
    task. Texts are read for the posts chosen only.
    """
    checkpoint_root(feed_df.sparkSession)
    matched = match_topics(tag_occurrences(post_tags(feed_df, ("created_at",)), carry=["created_at"]), cat)
    chosen = top_n_per_group(matched, ["topic"], [F.col("created_at"), F.col("post_id"), F.col("tag_pos")], n, "seq") \
        .select("topic", "seq", "post_id", "tag_pos", "hashtag").checkpoint()
    ids = broadcast_if_small(chosen.select("post_id").distinct())
    texts = distinct_posts(feed_df.join(ids, "post_id", "left_semi"), ["text"])
    return chosen.join(texts, "post_id").select("topic", "seq", "post_id", "tag_pos", "hashtag",
                                                F.concat(F.col("hashtag"), F.lit("\t"), flatten_newlines("text")).alias("line"))


def capture_topic_matches(spark: SparkSession, tables: str) -> DataFrame:
    """First ten tag matches of each topic over the deduplicated feed, as tagged lines."""
    return capture_matches(common.feed(spark, tables), common.catalogue(spark, tables))


def score_with_custom_scorer(spark: SparkSession, tables: str, scorer=None) -> DataFrame:
    """Every post scored by a caller-supplied ``text -> number`` function.

    ``scorer`` runs on executors in Arrow batches. Without one, the lexicon
    rule written as plain Python is used, which makes the result directly
    comparable with ``score_post_polarity``.
    """
    if scorer is None:
        from tagpulse.functions.rule_scorer import lexicon_scorer
        from tagpulse.operators.joins import BROADCAST_ROW_LIMIT
        from tagpulse.operators.sentiment import lexicon_pairs
        pairs = lexicon_pairs(common.lexicon(spark, tables), BROADCAST_ROW_LIMIT)
        if pairs is None:
            raise ValueError(f"the plain scorer holds its lexicon in memory: at most {BROADCAST_ROW_LIMIT} words")
        scorer = lexicon_scorer(pairs)
    posts = distinct_posts(common.feed_for_text(spark, tables), ["text"])
    return score_with(posts, scorer, "text", "score").select("post_id", "score")
