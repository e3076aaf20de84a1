"""Merge each day's newly landed feed rows into a persistent posts table keyed by post id.

Increments are the UTC days of ``received_at``, applied in day order. An
increment adds its posts to the buckets of the time they were written in,
beside what is there, and neither reads nor rewrites other posts; a bucket with many such
parts is put together by the next increment that touches it. A landed file is
merged once, so re-running changes nothing; files that land later, for a new
day or an old one, make further increments; and after a stop the next run
goes on with what has not been merged.

Merge rule: a post has the values of its earliest delivery and counts the
records of all. So the table always equals the ingested posts table over the
files merged.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tagpulse.operators.posts import ingest_posts, utc_day, valid_records
from tagpulse.plans import common
from tagpulse.session import new_work_dir
from tagpulse.streaming.state import BUCKET, BucketState

POSTS_SCHEMA = ("post_id bigint, created_at timestamp, received_at timestamp, author_id bigint, text string, "
                "hashtags array<string>, deliveries bigint, is_repost boolean")
FILES_SCHEMA = "_day date, landed_file string"
# Post ids carry their creation time in the high bits; 2**48 ids span about 19 hours.
ID_BUCKET_SHIFT = 48


def merged_posts(posts: DataFrame) -> DataFrame:
    """One row per post from what several increments say of it."""
    values = [c for c in posts.columns if c not in ("post_id", "deliveries")]
    return posts.groupBy("post_id").agg(
        F.min_by(F.struct(*values), "received_at").alias("_first"), F.sum("deliveries").alias("deliveries")) \
        .select("post_id", "_first.*", "deliveries").select(posts.columns)


def posts_table(spark: SparkSession, table_root: str) -> BucketState:
    """The stored posts, in buckets of the time-ordered post id."""
    return BucketState(spark, f"{table_root.rstrip('/')}/posts", POSTS_SCHEMA, merged_posts)


def upsert_days(spark: SparkSession, feed: DataFrame, table_root: str) -> DataFrame:
    """Merge every landed file of ``feed`` not yet merged into the table at ``table_root``; return the whole table."""
    table, files = posts_table(spark, table_root), f"{table_root.rstrip('/')}/files"
    records = valid_records(feed).withColumn("_day", utc_day("received_at"))
    done = table.finished()
    if done:
        merged = spark.read.schema(FILES_SCHEMA).parquet(*(f"{files}/increment={n}" for n in range(done)))
        records = records.join(merged, ["_day", "landed_file"], "left_anti")
    # One row per calendar day: bounded by the time span, not the data volume.
    days = sorted(r[0] for r in records.select("_day").distinct().collect())
    for number, day in enumerate(days, done):
        increment = records.filter(F.col("_day") == F.lit(day))
        # The increment counts once its posts are in, so its files may be listed first.
        increment.select("_day", "landed_file").distinct().write.mode("overwrite").parquet(f"{files}/increment={number}")
        table.add(ingest_posts(increment.drop("_day")).withColumn(BUCKET, F.shiftright("post_id", ID_BUCKET_SHIFT)), number)
    return table.current()


def upsert_posts_table(spark: SparkSession, tables: str) -> DataFrame:
    """The posts table built by merging the feed day by day into a fresh table folder."""
    return upsert_days(spark, common.feed(spark, tables), f"{new_work_dir(spark, 'posts-table')}/posts")
