"""Hashtag analytics over the deduplicated feed, tracked or not.

A tag occurrence is one entity tag of a post, normalised to ``#`` plus its
lower-case form; posts without entities have none. Every job starts from
:func:`tagpulse.operators.posts.post_tags`, which deduplicates posts with
their tag arrays already computed per record.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tagpulse.operators.posts import (
    distinct_posts,
    hour_start,
    post_tags,
    raw_tag_texts,
    tag_occurrences,
    utc_day,
    utc_hour_index,
    valid_records,
)
from tagpulse.operators.ranking import top_n_per_group
from tagpulse.operators.topics import filter_tracked
from tagpulse.plans import common

TRENDING_TOP = 10
TRENDING_MIN_OCCURRENCES = 5
SPIKE_MIN_OCCURRENCES = 20
SPIKE_FACTOR = 3
TRAILING_HOURS = 24
DAILY_TOP = 20
# Relative standard deviation of the distinct-author sketch.
AUTHOR_SKETCH_RSD = 0.01


def occurrences(spark: SparkSession, tables: str, carry=("created_at", "author_id")) -> DataFrame:
    """One row per tag occurrence of a deduplicated post: post_id, tag_pos, hashtag, ``carry``."""
    return tag_occurrences(post_tags(common.feed(spark, tables), carry), carry=list(carry))


def daily_hashtag_trend(spark: SparkSession, tables: str) -> DataFrame:
    """Per UTC day and tag: occurrences, distinct posts and distinct authors."""
    occ = occurrences(spark, tables).withColumn("day", utc_day("created_at"))
    # Per (day, tag, post) first, so distinct counts need no per-group sets.
    per_post = occ.groupBy("day", "hashtag", "post_id").agg(
        F.count(F.lit(1)).alias("n"), F.min("author_id").alias("author_id"))
    per_author = per_post.groupBy("day", "hashtag", "author_id").agg(
        F.sum("n").alias("n"), F.count(F.lit(1)).alias("posts"))
    return per_author.groupBy("day", "hashtag").agg(
        F.sum("n").alias("occurrences"), F.sum("posts").alias("posts"),
        F.count(F.lit(1)).alias("authors"))


def hourly_counts(occ: DataFrame) -> DataFrame:
    """Occurrences per (UTC hour index, tag)."""
    return occ.groupBy(utc_hour_index("created_at").alias("hour"), "hashtag").agg(
        F.count(F.lit(1)).alias("occurrences"))


def with_trailing_mean(hourly: DataFrame, hours: int = TRAILING_HOURS) -> DataFrame:
    """Add the mean hourly count of the ``hours`` preceding hours (empty hours count 0).

    The window runs per tag over its hourly counts only, whose number is
    bounded by the time span, not by the data volume.
    """
    w = Window.partitionBy("hashtag").orderBy("hour").rangeBetween(-hours, -1)
    return hourly.withColumn("trailing_mean",
                             F.coalesce(F.sum("occurrences").over(w), F.lit(0)).cast("double") / hours)


def trending_hashtags(spark: SparkSession, tables: str) -> DataFrame:
    """Per hour, the ten tags that rose most above their own previous-day average."""
    hourly = with_trailing_mean(hourly_counts(occurrences(spark, tables, carry=("created_at",))))
    cands = (hourly.filter(F.col("occurrences") >= TRENDING_MIN_OCCURRENCES)
             .withColumn("baseline", F.col("trailing_mean"))
             .withColumn("score", F.col("occurrences") / (F.col("baseline") + 1)))
    top = top_n_per_group(cands, ["hour"], [F.col("score").desc(), F.col("hashtag").asc()], TRENDING_TOP)
    return top.select(hour_start("hour").alias("hour_start"), "rank", "hashtag", "occurrences",
                      "baseline", "score")


def hashtag_spike_alerts(spark: SparkSession, tables: str) -> DataFrame:
    """Hours in which a tracked tag occurs at least 20 times and over 3x its trailing mean."""
    occ = filter_tracked(occurrences(spark, tables, carry=("created_at",)),
                         common.tracked(spark, tables, list_name=None))
    hourly = with_trailing_mean(hourly_counts(occ))
    alerts = hourly.filter((F.col("occurrences") >= SPIKE_MIN_OCCURRENCES)
                           & (F.col("occurrences") > SPIKE_FACTOR * F.col("trailing_mean")))
    return alerts.select(hour_start("hour").alias("hour_start"), "hashtag", "occurrences", "trailing_mean")


def distinct_pairs(values: Column) -> Column:
    """All pairs (a, b) with a < b of a sorted array of distinct values.

    The pairs of one post's tags are the counted result itself; their number
    is fixed by that post's own tags.
    """
    return F.flatten(F.transform(values, lambda a, i: F.transform(
        F.slice(values, i + 2, F.greatest(F.size(values) - i - 1, F.lit(0))),
        lambda b: F.struct(a.alias("a"), b.alias("b")))))


def cooccurrence_counts(post_tag_sets: DataFrame, min_posts: int = 1) -> DataFrame:
    """tag_a < tag_b and the number of posts carrying both, from per-post tag arrays."""
    sets = post_tag_sets.select(F.array_sort(F.array_distinct(F.filter("hashtags", lambda t: t.isNotNull())))
                                .alias("tags")).filter(F.size("tags") >= 2)
    pairs = sets.select(F.explode(distinct_pairs(F.col("tags"))).alias("p"))
    counts = pairs.groupBy(F.col("p.a").alias("tag_a"), F.col("p.b").alias("tag_b")).agg(
        F.count(F.lit(1)).alias("posts"))
    return counts.filter(F.col("posts") >= min_posts) if min_posts > 1 else counts


def hashtag_cooccurrence(spark: SparkSession, tables: str) -> DataFrame:
    """Posts carrying each unordered pair of distinct tags."""
    return cooccurrence_counts(post_tags(common.feed(spark, tables), ()))


def hashtag_case_variants(spark: SparkSession, tables: str) -> DataFrame:
    """Per normalised tag: distinct raw spellings, occurrences and the commonest spelling."""
    records = valid_records(common.feed(spark, tables)).select("post_id", "received_at",
                                                               raw_tag_texts("entities").alias("raw"))
    posts = distinct_posts(records, ["raw"])
    occ = posts.select(F.explode("raw").alias("raw")).filter(F.col("raw").isNotNull())
    per_spelling = occ.groupBy(F.concat(F.lit("#"), F.lower("raw")).alias("hashtag"), "raw").agg(
        F.count(F.lit(1)).alias("n"))
    return per_spelling.groupBy("hashtag").agg(
        F.count(F.lit(1)).alias("variants"),
        F.sum("n").alias("occurrences"),
        F.min(F.struct((-F.col("n")).alias("neg"), F.col("raw")))["raw"].alias("top_variant"))


def hashtag_first_last_seen(spark: SparkSession, tables: str) -> DataFrame:
    """Per tag: first and last write time, the post that introduced it, occurrences."""
    occ = occurrences(spark, tables, carry=("created_at",))
    return occ.groupBy("hashtag").agg(
        F.min("created_at").alias("first_seen"),
        F.max("created_at").alias("last_seen"),
        F.min(F.struct("created_at", "post_id"))["post_id"].alias("first_post_id"),
        F.count(F.lit(1)).alias("occurrences"))


def _tag_posts(spark: SparkSession, tables: str) -> DataFrame:
    # One row per (tag, post) with the post's author.
    occ = occurrences(spark, tables, carry=("author_id",))
    return occ.groupBy("hashtag", "post_id").agg(F.min("author_id").alias("author_id"))


def distinct_authors_per_hashtag(spark: SparkSession, tables: str) -> DataFrame:
    """Per tag: exact distinct posts and authors, and the busiest author's part."""
    per_author = _tag_posts(spark, tables).groupBy("hashtag", "author_id").agg(
        F.count(F.lit(1)).alias("posts"))
    out = per_author.groupBy("hashtag").agg(
        F.sum("posts").alias("posts"), F.count(F.lit(1)).alias("authors"),
        F.max("posts").alias("top_author_posts"))
    return out.withColumn("top_author_share", F.col("top_author_posts") / F.col("posts"))


def approx_distinct_authors_per_hashtag(spark: SparkSession, tables: str) -> DataFrame:
    """Per tag: exact distinct posts and a sketch estimate of distinct authors."""
    out = _tag_posts(spark, tables).groupBy("hashtag").agg(
        F.count(F.lit(1)).alias("posts"),
        F.approx_count_distinct("author_id", AUTHOR_SKETCH_RSD).alias("authors_est"))
    return out.withColumn("authors_est", F.least(F.greatest(F.col("authors_est"), F.lit(1)), F.col("posts")))


def approx_top_hashtags(spark: SparkSession, tables: str) -> DataFrame:
    """Per UTC day: the 20 heaviest tags and their counts.

    Counts come from one partially aggregated group-by on (day, tag), whose
    state is bounded by the distinct tags per task, and are exact, which is
    within any error allowance; the per-day cut uses a partial group limit.
    """
    occ = occurrences(spark, tables, carry=("created_at",))
    counts = occ.groupBy(utc_day("created_at").alias("day"), "hashtag").agg(
        F.count(F.lit(1)).alias("occurrences_est"))
    top = top_n_per_group(counts, ["day"], [F.col("occurrences_est").desc(), F.col("hashtag").asc()],
                          DAILY_TOP)
    return top.select("day", "rank", "hashtag", "occurrences_est")
