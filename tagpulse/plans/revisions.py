"""Daily topic sentiment that is restated as late posts arrive, with every earlier figure kept.

The table is a folder of runs, ``run=<id>``. A run holds the revisions of all
dates of arrival that it applied and counts once it is complete, so after a
stop the next run starts at the first date not yet applied.
"""

from __future__ import annotations

import uuid
from datetime import date

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tagpulse.operators.posts import utc_day, valid_records
from tagpulse.operators.sentiment import label_counts
from tagpulse.plans import common
from tagpulse.session import new_work_dir
from tagpulse.streaming.batches import complete_folders

COUNTS = ("total", "negative", "neutral", "positive")
SCHEMA = ("day date, topic string, as_of date, revision int, total bigint, negative bigint, neutral bigint, "
          "positive bigint, added bigint")


def read_revisions(spark: SparkSession, table: str) -> DataFrame:
    """All revisions of complete runs."""
    runs = complete_folders(spark, f"{table}/run=*")
    return spark.read.schema(SCHEMA).parquet(*runs) if runs else spark.createDataFrame([], SCHEMA)


def last_whole_date(feed: DataFrame) -> date | None:
    """The day before the last date of arrival, on which more posts may still arrive."""
    return valid_records(feed).agg(F.date_sub(F.max(utc_day("received_at")), 1)).first()[0]


def revise_topic_sentiment(spark: SparkSession, feed: DataFrame, catalogue: DataFrame, lexicon: DataFrame, table: str,
                           through: date | None = None) -> DataFrame:
    """Append the revisions of all dates of arrival that ``table`` lacks, and return the table.

    A date has to be complete when it is applied; ``through`` is the last one
    to apply (by default the last in the feed). A post counts on the date of
    its first delivery only: of the records of earlier dates just the ids are
    read, to leave out posts that have arrived before.
    """
    before = read_revisions(spark, table)
    last = before.agg(F.max("as_of")).first()[0]
    records = valid_records(feed).withColumn("as_of", utc_day("received_at"))
    if through is not None:
        records = records.filter(F.col("as_of") <= F.lit(through))
    if last is not None:
        applied = F.col("as_of") <= F.lit(last)
        known = records.filter(applied).select("post_id")
        records = records.filter(~applied)
        if records.isEmpty():
            return before
        records = records.join(known, "post_id", "left_anti")
    matches = common.scored_matches(records, catalogue, lexicon, carry=("created_at", "as_of"))
    added = label_counts(matches.withColumn("day", utc_day("created_at")), ["day", "topic", "as_of"])
    # From here on there is a row for each day, topic and date of arrival.
    so_far = Window.partitionBy("day", "topic").orderBy("as_of")
    stored = before.groupBy("day", "topic").agg(F.max_by(F.struct("revision", *COUNTS), "revision").alias("stored"))
    revised = added.withColumn("new", F.struct(
        F.row_number().over(so_far).alias("revision"), *(F.sum(c).over(so_far).alias(c) for c in COUNTS)))
    value = lambda c: (F.col("new")[c] + F.coalesce(F.col("stored")[c], F.lit(0))).alias(c)
    revised.join(stored, ["day", "topic"], "left").select(
        "day", "topic", "as_of", value("revision"), *(value(c) for c in COUNTS), F.col("total").alias("added")) \
        .write.parquet(f"{table}/run={uuid.uuid4().hex}")
    return read_revisions(spark, table)


def topic_sentiment_revisions(spark: SparkSession, tables: str) -> DataFrame:
    """Every figure that daily topic sentiment had as the feed arrived, in a fresh table."""
    return revise_topic_sentiment(spark, common.feed_for_text(spark, tables), common.catalogue(spark, tables),
                                  common.lexicon(spark, tables), f"{new_work_dir(spark, 'revisions')}/table")
