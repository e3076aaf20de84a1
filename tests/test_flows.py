"""Landed files end to end: ingest with quarantine, and relay, reports and charts over stops and restarts."""

from __future__ import annotations

import json
import os
from datetime import date

import pytest
from pyspark.sql import functions as F
from tagpulse.plans import common, ingest, revisions
from tests.compare import spark_rows

CATALOGUE = [("Colours", "#red"), ("Colours", "#blue"), ("Col our", "#red")]
LEXICON = [("good", 700), ("bad", -600)]


def record(number: int, minute: int, text: str | None, *tags: str, **changes) -> dict:
    """A made-up feed record that arrives a minute after it was written."""
    time = "2026-03-02T10:{:02}:00.000000Z".format
    return {"post_id": number, "created_at": time(minute), "received_at": time(minute + 1), "author_id": 7, "text": text,
            "entities": {"hashtags": [{"text": t, "indices": [0, 1]} for t in tags]}} | changes


# Two lots of landed files; the second repeats a post of the first.
FIRST = {"dt=1/a.jsonl": [record(1, 1, "good\nday", "Red", "red"), record(2, 2, None, "BLUE")],
         "dt=1/b.jsonl": [record(3, 3, "bad", "green"), record(4, 4, "not good", "blue")]}
SECOND = {"dt=2/c.jsonl": [record(1, 9, "good\nday", "Red", "red"), record(5, 9, "bad\tbad", "red", "blue")]}


def land(folder, files: dict) -> None:
    """Write files whose times ascend with their names, as they would arrive."""
    for name, records in sorted(files.items()):
        path = folder / name
        path.parent.mkdir(parents=True, exist_ok=True)
        path.write_text("".join((r if isinstance(r, str) else json.dumps(r)) + "\n" for r in records), encoding="utf-8")
        os.utime(path, (1_700_000_000 + ord(path.stem),) * 2)


@pytest.fixture(scope="module")
def catalogue(spark):
    return spark.createDataFrame(CATALOGUE, "topic string, hashtag string")


@pytest.fixture(scope="module")
def lexicon(spark):
    return spark.createDataFrame(LEXICON, "word string, score int")


def test_broken_records_are_quarantined(spark, tmp_path):
    whole = json.dumps(record(1, 1, "first", "Red"))
    # Made up: each way in which a record can be broken, one of them in two ways.
    files = {"dt=1/a.jsonl": [whole[:-1], record(2, 1, "x", author_id="n/a"), record(3, 1, "x", post_id=None), "[]", "  ",
                              record(4, 1, None)],
             "dt=1/b.jsonl": [record(1, 2, "second", "Red"), record(4, 2, None), record(5, 1, "x", created_at=None),
                              record(6, 1, "x", received_at=None, post_id=None), record(7, 1, "x", received_at="soon")],
             "dt=1/c.jsonl": ["not json"]}
    land(tmp_path / "landing", files)
    load = lambda n: ingest.ingest_landed_files(spark, str(tmp_path / "landing"), str(tmp_path / f"posts{n}"), str(tmp_path / f"bad{n}"))
    columns = ["landed_file", "records", "accepted", "bad_schema", "no_id", "no_time", "new_posts"]
    account = spark_rows(load(1).select(columns))
    assert account == [("dt=1/a.jsonl", 5, 1, 3, 1, 0, 1), ("dt=1/b.jsonl", 5, 2, 1, 1, 1, 1), ("dt=1/c.jsonl", 1, 0, 1, 0, 0, 0)]
    posts = spark.read.parquet(str(tmp_path / "posts1"))
    assert spark_rows(posts.select("post_id", "text", "hashtags", "deliveries", "landed_file")) == [
        (1, "second", ("#red",), 1, "dt=1/b.jsonl"), (4, None, (), 2, "dt=1/a.jsonl")]
    rejected = spark.read.parquet(str(tmp_path / "bad1"))
    assert {r["record"] for r in rejected.collect()} >= {whole[:-1], "[]", "not json", json.dumps(record(2, 1, "x", author_id="n/a"))}
    assert spark_rows(load(2).select(columns)) == account
    for name, table in (("posts2", posts), ("bad2", rejected)):
        assert spark_rows(spark.read.parquet(str(tmp_path / name))) == spark_rows(table)


def test_revisions_by_increments(spark, tables, tmp_path):
    folder = tables["odd"]
    feed, cat, lex = common.feed(spark, folder), common.catalogue(spark, folder), common.lexicon(spark, folder)
    table = str(tmp_path / "revisions")
    apply = lambda through=None: revisions.revise_topic_sentiment(spark, feed, cat, lex, table, through)
    early = spark_rows(apply(date(2026, 3, 9)))
    assert early and spark_rows(apply(date(2026, 3, 9))) == early
    apply(date(2026, 3, 10))
    # A stopped run leaves a folder without a mark of success.
    (tmp_path / "revisions" / "run=stopped").mkdir()
    got = spark_rows(apply())
    assert set(early) < set(got)
    assert got == spark_rows(revisions.topic_sentiment_revisions(spark, folder)) == spark_rows(apply())
    assert apply().filter(F.col("negative") + F.col("neutral") + F.col("positive") != F.col("total")).isEmpty()


def test_revisions_leave_out_a_date_that_may_not_be_over(spark, tables, monkeypatch):
    from datetime import date, timedelta

    from tagpulse import cli
    seen = []
    monkeypatch.setattr(cli.revisions, "revise_topic_sentiment", lambda *args: seen.append(args[5] if len(args) > 5 else None))
    monkeypatch.setattr(type(spark), "stop", lambda self: None)
    monkeypatch.setattr(cli, "build_session", lambda name: spark)
    cli.main(["revise-topic-sentiment", tables["sf0.001"], "unused"])
    cli.main(["revise-topic-sentiment", tables["sf0.001"], "unused", "--through", "2020-01-02"])
    feed = cli.revisions.valid_records(cli.common.feed_for_text(spark, tables["sf0.001"]))
    last = feed.select(cli.revisions.utc_day("received_at").alias("day")).agg({"day": "max"}).first()[0]
    assert seen == [last - timedelta(days=1), date(2020, 1, 2)]
