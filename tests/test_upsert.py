"""Merging landed files into the posts table, whenever they land."""

from __future__ import annotations

import tempfile

import pytest
from pyspark.sql import functions as F

from tagpulse.operators.posts import ingest_posts
from tagpulse.plans import feed, upsert
from tests.compare import spark_rows


def new_table() -> str:
    return tempfile.mkdtemp(prefix="run-upsert-") + "/posts"


@pytest.fixture(scope="module")
def some_days(spark, tables):
    """The feed of four days, enough for several increments."""
    raw = feed.common.feed(spark, tables["sf0.001"])
    return raw.filter("received_at < timestamp'2026-03-06 00:00:00'").cache()


def test_upsert_equals_ingest_and_reruns_change_nothing(spark, some_days):
    root = new_table()
    first = spark_rows(upsert.upsert_days(spark, some_days, root))
    assert first == spark_rows(ingest_posts(some_days))
    increments = upsert.posts_table(spark, root).finished()
    assert increments >= 3
    assert spark_rows(upsert.upsert_days(spark, some_days, root)) == first
    assert upsert.posts_table(spark, root).finished() == increments


def test_files_that_land_later_are_merged(spark, some_days):
    """A run at noon, then one after the day is over, then a file of an old day."""
    root = new_table()
    late = some_days.filter("received_at < timestamp'2026-03-03 12:00:00'").agg(F.min("landed_file")).first()[0]
    on_time = some_days.filter(F.col("landed_file") != late)
    noon = on_time.filter("received_at < timestamp'2026-03-04 12:00:00'")
    assert spark_rows(upsert.upsert_days(spark, noon, root)) == spark_rows(ingest_posts(noon))
    assert spark_rows(upsert.upsert_days(spark, on_time, root)) == spark_rows(ingest_posts(on_time))
    assert spark_rows(upsert.upsert_days(spark, some_days, root)) == spark_rows(ingest_posts(some_days))


def test_a_stop_between_days_is_made_up_for(spark, some_days, monkeypatch):
    root, ingest, calls = new_table(), upsert.ingest_posts, []

    def stopping(increment):
        calls.append(1)
        if len(calls) == 3:
            raise KeyboardInterrupt
        return ingest(increment)

    monkeypatch.setattr(upsert, "ingest_posts", stopping)
    with pytest.raises(KeyboardInterrupt):
        upsert.upsert_days(spark, some_days, root)
    monkeypatch.setattr(upsert, "ingest_posts", ingest)
    assert upsert.posts_table(spark, root).finished() == 2
    assert spark_rows(upsert.upsert_days(spark, some_days, root)) == spark_rows(ingest_posts(some_days))


def test_an_increment_writes_only_the_buckets_its_posts_are_in(spark, some_days):
    root = new_table()
    upsert.upsert_days(spark, some_days, root)
    table = upsert.posts_table(spark, root)
    before = table._parts(table.finished())
    old = some_days.orderBy("post_id").limit(1)
    again = old.withColumn("landed_file", F.lit("late.json")).withColumn("received_at", F.lit("2026-03-05 23:59:59").cast("timestamp"))
    both = some_days.unionByName(again)
    assert spark_rows(upsert.upsert_days(spark, both, root)) == spark_rows(ingest_posts(both))
    after = table._parts(table.finished())
    assert [bucket for bucket in after if after[bucket] != before.get(bucket)] == [str(old.first()["post_id"] >> upsert.ID_BUCKET_SHIFT)]
