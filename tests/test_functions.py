"""Column functions on small hand-made rows, including odd ones.

All post text here is made up for the tests.
"""

from __future__ import annotations

import re

import pytest
from pyspark.sql import functions as F

from tagpulse.functions.hashtags import normalize_catalogue_tag, normalize_hashtag
from tagpulse.functions.lines import first_field, rest_after_first_tab, second_field
from tagpulse.functions.rule_scorer import hit_sum_and_hits
from tagpulse.functions.text import clean_text, clean_text_compat, flatten_newlines
from tagpulse.operators.sentiment import score_texts_with_join, score_texts_with_map

LEXICON = [("great", 900), ("love", 800), ("happy", 700), ("good", 600), ("nice", 400), ("slow", -200),
           ("bad", -600), ("hate", -800), ("awful", -900), ("terrible", -1000)]


def one_col(spark, values, expr, typ="string"):
    df = spark.createDataFrame([(v,) for v in values], f"v {typ}")
    return [r[0] for r in df.select(expr(F.col("v"))).collect()]


@pytest.mark.parametrize("text, want", [
    ("RT @ann_b: Great car! #Tesla https://example.com/x1", "RT Great car Tesla"),
    ("wow!!! ok!", "wow ok"),
    ("café au lait", "caf au lait"),
    ("a &amp; b", "a amp b"),
    ("isn't  bad", "isn t bad"),
    ("@bob", ""),
    ("", ""),
    (None, None),
])
def test_clean_text(spark, text, want):
    assert one_col(spark, [text], clean_text) == [want]


@pytest.mark.parametrize("text, want", [
    ("RT @ann_b: Great car! #Tesla https://example.com/x1", "RT _b Great car #Tesla https://example.com/x1"),
    ("wow!!! ok!", "wow!! ok!"),
    ("café au lait", "caf au lait"),
    ("a &amp; b", "a &amp b"),
    ("isn't  bad", "isn't bad"),
    ("@bob", ""),
    ("tab\there nbsp\x1csep", "tab here nbsp sep"),
    (None, None),
])
def test_clean_text_compat(spark, text, want):
    assert one_col(spark, [text], clean_text_compat) == [want]


def test_clean_compat_matches_python_rules(spark, tables):
    # The older cleaner written with Python's re and str.split, over a whole table.
    pattern = re.compile(r"(@[A-Za-z0-9]+)|([^0-9A-Za-z \t]) | (\w+:\ / \ / \S+)")
    df = spark.read.parquet(f"{tables['odd']}/post_feed.parquet").select("text").filter("text is not null")
    rows = df.select("text", clean_text_compat(F.col("text")).alias("c")).collect()
    bad = [r for r in rows if " ".join(pattern.sub(" ", r["text"]).split()) != r["c"]]
    assert not bad[:3]


def test_clean_is_idempotent(spark, tables):
    df = spark.read.parquet(f"{tables['odd']}/post_feed.parquet").select(clean_text(F.col("text")).alias("c"))
    assert df.filter(~F.col("c").eqNullSafe(clean_text(F.col("c")))).count() == 0


def test_flatten_newlines(spark):
    assert one_col(spark, ["one\ntwo\r\tthree"], flatten_newlines) == ["one two\r\tthree"]


@pytest.mark.parametrize("raw, want", [
    ("RED", "#red"), ("Red", "#red"), ("ılık", "#ılık"), (None, None),
])
def test_normalize_hashtag(spark, raw, want):
    assert one_col(spark, [raw], normalize_hashtag) == [want]


@pytest.mark.parametrize("raw, want", [
    ("#green ", "#green"), ("mañanadrive", "#mañanadrive"), ("#Aurelialife", "#aurelialife"), ("  #x", "#x"),
])
def test_normalize_catalogue_tag(spark, raw, want):
    assert one_col(spark, [raw], normalize_catalogue_tag) == [want]


@pytest.mark.parametrize("line, tag, text, compat", [
    ("#red\ta\tb", "#red", "a\tb", "a"),
    ("plain", "plain", None, None),
    ("", "", None, None),
    ("#red\t", "#red", "", ""),
    ("#red\tx\r", "#red", "x\r", "x\r"),
])
def test_line_split(spark, line, tag, text, compat):
    df = spark.createDataFrame([(line,)], "line string")
    row = df.select(first_field("line"), rest_after_first_tab("line"), second_field("line")).first()
    assert tuple(row) == (tag, text, compat)
    if text is not None:
        assert tag + "\t" + text == line


PHRASES = [
    ("Great ride, love it!", 0.85), ("terrible service!!!", -1.0), ("not good at all", -0.3),
    ("good engine &amp; bad seats", 0.0), ("parked by the café door", 0.0), ("never bad, always nice", 0.35),
    ('"slow" and awful…', -0.55), ("so  happy today", 0.7), ("nice but slow", 0.1), ("I hate traffic", -0.8),
    ("seen on the road", 0.0), (None, 0.0), ("", 0.0),
]


@pytest.mark.parametrize("strategy", ["map", "join"])
def test_polarity_by_phrase(spark, strategy):
    df = spark.createDataFrame([(i, t) for i, (t, _) in enumerate(PHRASES)], "post_id long, text string")
    if strategy == "map":
        scored = score_texts_with_map(df, LEXICON)
    else:
        lex = spark.createDataFrame(LEXICON, "word string, score int")
        scored = score_texts_with_join(df, lex, ["post_id"])
    got = {r["post_id"]: (r["polarity"], r["label"]) for r in scored.collect()}
    for i, (_, want) in enumerate(PHRASES):
        assert got[i][0] == pytest.approx(want), PHRASES[i]
        assert got[i][1] == (1 if want > 0 else -1 if want < 0 else 0)


def test_scores_equal_python_rule(spark, tables):
    lex = spark.read.parquet(f"{tables['odd']}/lexicon_words.parquet")
    pairs = [(r["word"], r["score"]) for r in lex.collect()]
    df = spark.read.parquet(f"{tables['odd']}/post_feed.parquet").select("post_id", "text").dropDuplicates(["post_id"])
    got = score_texts_with_map(df, pairs).select("text", "hit_sum", "hits").collect()
    lexicon = dict(pairs)
    bad = [r for r in got if hit_sum_and_hits(r["text"], lexicon) != (r["hit_sum"], r["hits"])]
    assert not bad[:3]
