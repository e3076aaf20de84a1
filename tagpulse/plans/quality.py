"""Data-quality and feed-health jobs: catalogue checks, entity offsets,
redeliveries, arrival delays, language breakdown."""

from __future__ import annotations

from fractions import Fraction

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tagpulse.functions.hashtags import normalize_catalogue_tag, trim_space
from tagpulse.operators.joins import broadcast_if_small
from tagpulse.operators.posts import distinct_posts, first_deliveries, utc_day, valid_records
from tagpulse.operators.quantiles import exact_percentiles
from tagpulse.plans import common
from tagpulse.sinks.versions import read_version, write_version
from tagpulse.sources.tables import read_table

LATE_AFTER_US = 600 * 1_000_000
# Rank accuracy of the lateness sketch: 1 / accuracy of the rank.
LATENESS_SKETCH_ACCURACY = 100_000

# Hash signs a tag may start with in text: number sign and its full-width form.
TAG_SIGNS = "#＃"


def validate_topic_catalogue(spark: SparkSession, tables: str) -> DataFrame:
    """Normalised catalogue rows with raw row counts and respelled / shared flags."""
    raw = read_table(spark, tables, "topic_tags")
    norm = raw.select(trim_space("topic").alias("topic"), normalize_catalogue_tag("hashtag").alias("hashtag"),
                      F.col("hashtag").alias("raw"))
    grouped = norm.groupBy("topic", "hashtag").agg(
        F.count(F.lit(1)).alias("raw_rows"),
        F.max(F.col("raw") != F.col("hashtag")).alias("respelled"))
    topics_per_tag = grouped.groupBy("hashtag").agg(F.count(F.lit(1)).alias("_topics"))
    return grouped.join(topics_per_tag, "hashtag").select(
        "topic", "hashtag", "raw_rows", "respelled", (F.col("_topics") > 1).alias("shared"))


def normalize_watch_lists(spark: SparkSession, tables: str) -> DataFrame:
    """Normalised track-list rows with raw counts, respelled flag and catalogue membership."""
    return with_membership(read_table(spark, tables, "watch_tags"), common.catalogue(spark, tables))


def with_membership(watch_tags: DataFrame, catalogue: DataFrame) -> DataFrame:
    """Each list's normalised hashtags, and whether the (normalised) catalogue has them."""
    norm = watch_tags.select("list_name", normalize_catalogue_tag("hashtag").alias("hashtag"), F.col("hashtag").alias("raw"))
    grouped = norm.groupBy("list_name", "hashtag").agg(
        F.count(F.lit(1)).alias("raw_rows"),
        F.max(F.col("raw") != F.col("hashtag")).alias("respelled"))
    cat = catalogue.select("hashtag").distinct().withColumn("in_catalogue", F.lit(True))
    out = grouped.join(broadcast_if_small(cat), "hashtag", "left")
    return out.select("list_name", "hashtag", "raw_rows", "respelled",
                      F.coalesce("in_catalogue", F.lit(False)).alias("in_catalogue"))


def publish_catalogue(spark: SparkSession, tables: str, folder: str) -> None:
    """Write the checked catalogue and track lists to ``folder``, for jobs whose session names it in ``spark.tagpulse.catalogue``."""
    topics = f"{folder}/{common.PUBLISHED_TOPICS}"
    write_version(validate_topic_catalogue(spark, tables), topics)
    lists = with_membership(read_table(spark, tables, "watch_tags"), read_version(spark, topics).dropna(subset=["topic", "hashtag"]))
    write_version(lists, f"{folder}/{common.PUBLISHED_LISTS}")


def verify_entity_offsets(spark: SparkSession, tables: str) -> DataFrame:
    """Per post with text: entity tags, tags whose offsets miss, tags in the text, missing entities."""
    # The first delivery decides; a post whose first delivery has no text is left out.
    records = valid_records(common.feed_for_text(spark, tables))
    sign = f"[{TAG_SIGNS}]"

    def misplaced(h):
        start, end = F.get(h["indices"], 0), F.get(h["indices"], 1)
        # substring counts characters (code points) from 1.
        span = F.substring(F.col("text"), start + 1, end - start)
        ok = (start.isNotNull() & end.isNotNull() & (start >= 0) & (end - start == F.length(h["text"]) + 1)
              & (F.length(F.col("text")) >= end)
              & span.rlike(f"^{sign}") & (F.substring(span, F.lit(2), F.length(span)) == h["text"]))
        return ~F.coalesce(ok, F.lit(False))

    hashtags = F.col("entities.hashtags")
    checked = records.select(
        "post_id",
        F.when(F.col("entities").isNotNull(), F.coalesce(F.size(hashtags), F.lit(0))).alias("entity_tags"),
        F.when(F.col("entities").isNotNull(),
               F.coalesce(F.size(F.filter(hashtags, misplaced)), F.lit(0))).alias("offset_errors"),
        F.size(F.regexp_extract_all("text", F.lit(f"(?U){sign}(?=[\\p{{L}}\\p{{Nd}}_])"), 0)).alias("text_tags"),
        F.col("entities").isNull().alias("_no_entities"), "received_at")
    checked = checked.withColumn("missing_entities", F.col("_no_entities") & (F.col("text_tags") > 0)) \
        .withColumn("_has_text", F.col("text_tags").isNotNull())
    posts = distinct_posts(checked, ["entity_tags", "offset_errors", "text_tags", "missing_entities", "_has_text"]) \
        .filter(F.col("_has_text"))
    return posts.select("post_id", F.col("entity_tags").cast("int"), F.col("offset_errors").cast("int"),
                        F.col("text_tags").cast("int"), "missing_entities")


def redelivery_report(spark: SparkSession, tables: str) -> DataFrame:
    """Per UTC day of writing: records, posts, redelivered posts, extra records, exact copies.

    Records of a post agree on everything but ``received_at`` and
    ``landed_file``, so two records of a post are exact copies exactly when
    those two agree; distinct rows are counted on them within each post.
    """
    rows = valid_records(common.feed(spark, tables)).select(
        "post_id", utc_day("created_at").alias("day"), "received_at", "landed_file")
    per_row = rows.groupBy("day", "post_id", "received_at", "landed_file").agg(F.count(F.lit(1)).alias("n"))
    per_post = per_row.groupBy("day", "post_id").agg(F.sum("n").alias("records"),
                                                     F.count(F.lit(1)).alias("distinct_rows"))
    out = per_post.groupBy("day").agg(
        F.sum("records").alias("records"), F.count(F.lit(1)).alias("posts"),
        F.count_if(F.col("records") > 1).alias("redelivered_posts"),
        F.sum("distinct_rows").alias("_distinct"))
    return out.select("day", "records", "posts", "redelivered_posts",
                      (F.col("records") - F.col("posts")).alias("extra_records"),
                      (F.col("records") - F.col("_distinct")).alias("exact_copies"))


def _lateness(spark: SparkSession, tables: str) -> DataFrame:
    firsts = first_deliveries(common.feed(spark, tables), ["created_at"])
    return firsts.select("post_id", utc_day("created_at").alias("day"),
                         (F.unix_micros("received_at") - F.unix_micros("created_at")).alias("lateness_us"))


def late_arrival_profile(spark: SparkSession, tables: str) -> DataFrame:
    """Per UTC day of writing: posts, late posts, exact median and 99th percentile delay, max."""
    late = _lateness(spark, tables)
    basic = late.groupBy("day").agg(
        F.count(F.lit(1)).alias("posts"),
        F.count_if(F.col("lateness_us") > LATE_AFTER_US).alias("late_posts"),
        F.max("lateness_us").alias("max_us"))
    pct = exact_percentiles(late, ["day"], "lateness_us", {"p50_us": Fraction(1, 2), "p99_us": Fraction(99, 100)})
    return basic.join(pct, "day").select("day", "posts", "late_posts", "p50_us", "p99_us", "max_us")


def approx_lateness_quantiles(spark: SparkSession, tables: str) -> DataFrame:
    """Per UTC day of writing: exact post count and sketch median, p99 and p99.9 of delay."""
    late = _lateness(spark, tables)
    q = F.percentile_approx("lateness_us", [0.5, 0.99, 0.999], LATENESS_SKETCH_ACCURACY)
    out = late.groupBy("day").agg(F.count(F.lit(1)).alias("posts"), q.alias("q"))
    return out.select("day", "posts", *[F.col("q")[i].cast("long").alias(n)
                                        for i, n in enumerate(("p50_us", "p99_us", "p999_us"))])


def sentiment_by_language(spark: SparkSession, tables: str) -> DataFrame:
    """Per declared language (null is its own group): posts by label and mean polarity."""
    s = common.scored_posts(common.feed_for_text(spark, tables), common.lexicon(spark, tables), carry=("lang",))
    out = s.groupBy("lang").agg(
        F.count(F.lit(1)).alias("posts"),
        F.count_if(F.col("label") == -1).alias("negative"),
        F.count_if(F.col("label") == 0).alias("neutral"),
        F.count_if(F.col("label") == 1).alias("positive"),
        F.avg("polarity").alias("mean_polarity"))
    return out
