"""Streams that run until told to stop, their state, quarantine and windows, over records made up for the tests."""

from __future__ import annotations

import json

import pytest

from tagpulse import cli
from tagpulse.operators.sentiment import score_texts_with_join
from tagpulse.streaming.batches import  stop_mark
from tests.compare import spark_rows
from tests.test_flows import CATALOGUE, LEXICON, land, record


@pytest.fixture(scope="module")
def catalogue(spark):
    return spark.createDataFrame(CATALOGUE, "topic string, hashtag string")


@pytest.fixture(scope="module")
def lexicon(spark):
    return spark.createDataFrame(LEXICON, "word string, score int")


FILES = {"dt=1/a.jsonl": [record(1, 1, "good", "Red", "red"), "{broken", record(2, 1, "bad", author_id="n/a")],
         "dt=1/b.jsonl": [record(2, 2, "bad", "blue"), record(3, 2, "not bad", "green"), record(1, 3, "good", "Red")],
         "dt=1/c.jsonl": [record(4, 3, None, "BLUE"), record(5, 3, "good", "blue"), record(6, 3, "x", post_id=None)]}
EXPECTED = [("dt=1/a.jsonl", "Col our", "#red", 2, 0, 0, 2), ("dt=1/a.jsonl", "Colours", "#red", 2, 0, 0, 2),
            ("dt=1/b.jsonl", "Colours", "#blue", 1, 1, 0, 0), ("dt=1/c.jsonl", "Colours", "#blue", 2, 0, 1, 1)]
REPORT = ["landed_file", "topic", "hashtag", "total", "negative", "neutral", "positive"]


def test_a_live_command_counts_one_feed(spark, tmp_path, monkeypatch):
    """The command shares the session of the tests, which it must not end."""
    monkeypatch.setattr(cli, "build_session", lambda name: spark)
    monkeypatch.setattr(type(spark), "stop", lambda session: None)
    monkeypatch.setattr(cli, "stop_mark", lambda session, control: lambda: any(tmp_path.glob("reports/*/*.txt")))
    land(tmp_path / "landing", {"watch/a.txt": ["#a\tx", "#a\ty"], "topic/b.txt": ["#b\tx"]})
    folder = lambda name: str(tmp_path / name)
    cli.main(["batch-hashtag-counts", folder("landing"), folder("reports"), folder("checkpoint"), "--feed", "watch/", "--live"])
    lines = spark.read.option("recursiveFileLookup", "true").text(folder("reports"))
    assert [r["value"] for r in lines.collect()] == ["#a\t2"]


def test_a_text_is_cleaned_before_its_words_become_rows(spark, lexicon, capsys):
    posts = spark.createDataFrame([(1, "not good, good")], "post_id long, text string")
    scored = score_texts_with_join(posts, lexicon, ["post_id"])
    assert spark_rows(scored.select("hits", "negated_hits", "label")) == [(2, 1, 1)]
    scored.explain()
    above, generate, below = capsys.readouterr().out.partition("Generate")
    assert generate and "regexp_replace" in below and "regexp_replace" not in above
