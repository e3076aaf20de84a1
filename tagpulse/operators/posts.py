"""Posts from the raw feed: valid records, first deliveries, tag occurrences.

Records of one post agree in every column except ``received_at`` and
``landed_file`` (a redelivery). Two consequences drive the plans here:

- Anything computed from post content alone (tags, cleaned text, polarity)
  can be computed per record *before* the deduplicating shuffle, so the
  shuffle carries ids and small values, not text.
- Deduplication is an aggregation on ``post_id`` with map-side partial
  aggregation, which collapses exact copies before they leave the mapper.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tagpulse.functions.hashtags import normalize_hashtag

REQUIRED = ("post_id", "created_at", "received_at")
# Types whose aggregation buffers a hash aggregation can update in place.
FIXED_SIZE = (T.IntegralType, T.FractionalType, T.BooleanType, T.DateType, T.TimestampType)


def valid_records(feed: DataFrame) -> DataFrame:
    """Records that can be ingested: id, write time and arrival time present."""
    cond = None
    for c in REQUIRED:
        cond = F.col(c).isNotNull() if cond is None else cond & F.col(c).isNotNull()
    return feed.filter(cond)


def normalized_tags(entities: Column | str = "entities") -> Column:
    """Entity tags in list order as ``#`` + lower case; null when entities is null."""
    e = F.col(entities) if isinstance(entities, str) else entities
    return F.transform(e["hashtags"], lambda h: normalize_hashtag(h["text"]))


def raw_tag_texts(entities: Column | str = "entities") -> Column:
    """Entity tag texts in list order, as written."""
    e = F.col(entities) if isinstance(entities, str) else entities
    return F.transform(e["hashtags"], lambda h: h["text"])


def first_deliveries(feed: DataFrame, columns: Sequence[str] = ()) -> DataFrame:
    """One row per post_id: its first delivery.

    Output columns: post_id, received_at (earliest), deliveries (all records,
    exact copies included) and ``columns`` taken from the first delivery.
    Ties on received_at are identical records, so the choice is stable.
    """
    cols = [c for c in columns if c not in ("post_id", "received_at")]
    aggs = [F.min("received_at").alias("received_at"), F.count(F.lit(1)).alias("deliveries")]
    if cols:
        aggs.append(F.min_by(F.struct(*cols), F.col("received_at")).alias("_first"))
    out = valid_records(feed).groupBy("post_id").agg(*aggs)
    if cols:
        out = out.select("post_id", "received_at", "deliveries", "_first.*")
    return out


def ingest_posts(feed: DataFrame, carry: Sequence[str] = ()) -> DataFrame:
    """The clean posts table keyed by post_id (first delivery of every post), with its ``carry`` columns last."""
    firsts = first_deliveries(feed, ["created_at", "author_id", "text", "entities", "repost_of", *carry])
    return firsts.select(
        "post_id", "created_at", "received_at", "author_id", "text",
        normalized_tags("entities").alias("hashtags"),
        F.col("deliveries").cast("bigint").alias("deliveries"),
        F.col("repost_of").isNotNull().alias("is_repost"), *carry,
    )


def distinct_posts(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """One row per post_id with ``columns`` taken from its first delivery.

    ``df`` holds feed records (with ``received_at``), possibly with columns
    derived per record (tag arrays, scores). Deriving them before this
    aggregation keeps the shuffle to ids and small values; ``min_by`` on
    ``received_at`` picks the first delivery, and records tying on it are
    identical. Columns of fixed size are aggregated one by one, which needs
    no sort.
    """
    cols = [c for c in columns if c not in ("post_id", "received_at")]
    recs = valid_records(df)
    if not cols:
        return recs.select("post_id").distinct()
    if all(isinstance(recs.schema[c].dataType, FIXED_SIZE) for c in cols):
        return recs.groupBy("post_id").agg(*(F.min_by(c, "received_at").alias(c) for c in cols))
    return (recs.groupBy("post_id")
            .agg(F.min_by(F.struct(*cols), F.col("received_at")).alias("_first"))
            .select("post_id", "_first.*"))


def tag_occurrences(posts: DataFrame, carry: Sequence[str] = (),
                    tags_col: str = "hashtags") -> DataFrame:
    """One row per (post, tag position): post_id, tag_pos, hashtag, plus ``carry``.

    ``tags_col`` is an array of normalised tags; a null or empty array gives no rows.
    """
    return posts.select("post_id", *carry,
                        F.posexplode(tags_col).alias("tag_pos", "hashtag")) \
        .withColumn("tag_pos", F.col("tag_pos").cast("int")) \
        .filter(F.col("hashtag").isNotNull())


def spread_for_cpu(df: DataFrame) -> DataFrame:
    """Redistribute an input that arrives in fewer splits than the cluster has cores.

    A row group is read by one task, however large it is; text cleaning and
    scoring on a few of them would then run on a few cores. Inputs with rows
    in at least ``defaultParallelism`` partitions are left as they are, so no
    shuffle is added to a large table in many row groups. A file is split by
    its size, so splits without a row group of their own don't count.
    """
    cores = df.sparkSession.sparkContext.defaultParallelism
    if df.rdd.getNumPartitions() >= cores and df.select(F.spark_partition_id()).distinct().count() >= cores:
        return df
    return df.repartition(cores)


def utc_day(ts: Column | str) -> Column:
    """The UTC calendar date of a timestamp, whatever the session time zone."""
    t = F.col(ts) if isinstance(ts, str) else ts
    return F.date_from_unix_date(F.floor(F.unix_micros(t) / F.lit(86_400_000_000)).cast("int"))


def utc_hour_index(ts: Column | str) -> Column:
    """Whole UTC hours since the epoch."""
    t = F.col(ts) if isinstance(ts, str) else ts
    return F.floor(F.unix_micros(t) / F.lit(3_600_000_000)).cast("long")


def hour_start(hour_index: Column | str) -> Column:
    """The timestamp at which an hour index starts."""
    h = F.col(hour_index) if isinstance(hour_index, str) else hour_index
    return F.timestamp_micros(h * F.lit(3_600_000_000))


def post_tags(feed: DataFrame, carry: Sequence[str] = ("created_at", "author_id")) -> DataFrame:
    """Deduplicated posts with their normalised entity tags (``hashtags``) and ``carry``.

    The tags are computed per record, so the deduplicating shuffle carries
    only ids, times and tag arrays.
    """
    records = valid_records(feed).select("post_id", "received_at", *carry,
                                         normalized_tags("entities").alias("hashtags"))
    return distinct_posts(records, [*carry, "hashtags"])
