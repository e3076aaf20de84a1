"""Results do not depend on the size of the lexicon, on folder names or on line ends."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from tagpulse.functions.lines import parse_sentiment_body
from tagpulse.operators.joins import kept_lookup
from tagpulse.operators.posts import spread_for_cpu
from tagpulse.operators.sentiment import lexicon_pairs, score_texts_with_join, score_texts_with_map


def test_large_and_small_lexicons_score_alike(spark):
    texts = spark.createDataFrame([(1, "Good GOOD not good w17 w4000"), (2, "nothing"), (3, None)], "post_id int, text string")
    words = [("good", 500), ("Good", 100), (None, 3)]
    small = spark.createDataFrame([*words, ("w17", -30), ("w4000", 7)], "word string, score int")
    large = spark.createDataFrame([*words, *((f"w{i}", -30 if i == 17 else 7) for i in range(4500))], "word string, score int")
    results = [sorted(map(tuple, frame.select("post_id", "hit_sum", "hits", "negated_hits").collect())) for frame in (
        score_texts_with_map(texts, lexicon_pairs(small)), score_texts_with_map(texts, lexicon_pairs(large)),
        score_texts_with_join(texts, large, ["post_id"]))]
    assert results[0] == [(1, 2 * 100 * 2 - 100 - 60 + 14, 5, 1), (2, 0, 0, 0), (3, 0, 0, 0)]
    assert results[1] == results[2] == results[0]


def test_a_total_beyond_64_bits_makes_no_report(spark):
    row = spark.createDataFrame([("[99999999999999999999,[1]]",)], "body string").select(parse_sentiment_body("body").alias("x")).first()["x"]
    assert row["total"] is None and row["labels"] is None


def test_rows_of_one_row_group_are_spread_over_the_cores(spark, tmp_path):
    cores = spark.sparkContext.defaultParallelism
    spark.range(20_000).coalesce(1).write.parquet(str(tmp_path / "rows"))
    # Small splits cut the file into many, but only one of them holds the row group.
    before = spark.conf.get("spark.sql.files.maxPartitionBytes")
    spark.conf.set("spark.sql.files.maxPartitionBytes", "1000")
    try:
        rows = spark.read.parquet(str(tmp_path / "rows"))
        assert rows.rdd.getNumPartitions() >= cores
        assert spread_for_cpu(rows).select(F.spark_partition_id()).distinct().count() == cores
        assert spread_for_cpu(rows).count() == 20_000
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", before)


def test_small_lookup_table_is_kept_in_one_partition(spark):
    table = spark.range(100).repartition(20)
    kept = kept_lookup(table)
    assert (kept.rdd.getNumPartitions(), kept.count()) == (1, 100)
    kept.unpersist()
    kept = kept_lookup(table, limit=50)
    assert (kept.rdd.getNumPartitions(), kept.count()) == (20, 100)
    kept.unpersist()
