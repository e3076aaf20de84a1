"""Periodic runs against comparing every word with the one a period later, over texts made up for the test."""

from __future__ import annotations

import random
import re

import pyarrow as pa
from pyspark.sql import functions as F

from tagpulse.llm import periodic_runs

WORD = re.compile(r"[^\x20\x09-\x0D]+")


def plain(words: list[str]) -> list[tuple[int, int, int]]:
    found = []
    for period in range(1, len(words) // 4 + 1):
        i = 0
        while i + period < len(words):
            start = i
            while i + period < len(words) and words[i] == words[i + period]:
                i += 1
            length = i - start + period
            if i > start and length >= max(6, 4 * period):
                part = words[start: start + length]
                if not any(part[d:] == part[:-d] for d in range(1, period)):
                    found.append((start, length, period))
            i += 1
    return sorted(found, key=lambda run: (run[0], run[2]))


def made_up(seed: int) -> list[str | None]:
    rng = random.Random(seed)
    texts = [None, "", " ", "a a a a a a", "a a a a a"]
    for _ in range(150):
        letters, words = rng.choice(["a", "ab", "abc", "abcdefgh", ["word", "é", "日本", "x"]]), []
        for _ in range(rng.randint(0, 6)):
            part = [rng.choice(letters) for _ in range(rng.randint(1, 7))]
            words += part * rng.choice([1, 1, 4, 5, 9])
            words = words[: len(words) - rng.randint(0, 3)]
        texts.append(rng.choice(["", " ", "\n"]) + rng.choice([" ", " \t", "\r\n"]).join(words) + rng.choice(["", " \n"]))
    return texts


def test_runs_and_what_is_left_match_the_plain_search():
    for seed in range(8):
        texts = made_up(seed)
        for text, row in zip(texts, periodic_runs.scan(pa.array(texts)).to_pylist()):
            words = WORD.findall(text or "")
            runs = plain(words)
            assert [(r["start"], r["length"], r["period"]) for r in row["runs"]] == runs
            repeated = {i for start, length, period in runs for i in range(start + period, start + length)}
            assert row["collapsed"] == " ".join(w for i, w in enumerate(words) if i not in repeated)
            assert row["n_words"] == len(words)


def test_long_loops_are_one_run():
    loop = " ".join(f"w{i}" for i in range(1000)) + " "
    one_word, long_loop = periodic_runs.scan(pa.array(["x " * 200_000, "start " + loop * 50])).to_pylist()
    assert one_word["runs"] == [{"start": 0, "length": 200_000, "period": 1}] and one_word["collapsed"] == "x"
    assert long_loop["runs"] == [{"start": 1, "length": 50_000, "period": 1000}]


def test_repeated_rows_other_columns_and_empty_tables(spark):
    rows = [(1, "a b " * 5, "x"), (1, "a b " * 5, "x"), (None, None, None)]
    docs = spark.createDataFrame(rows, "doc_id bigint, text string, runs string")
    found = docs.withColumn("found", periodic_runs.periodic_runs("text")).select("doc_id", "runs", F.size("found.runs").alias("n"), "found.collapsed")
    assert sorted(map(tuple, found.collect()), key=str) == [(1, "x", 1, "a b"), (1, "x", 1, "a b"), (None, None, 0, "")]
    assert docs.limit(0).select(periodic_runs.periodic_runs("text")).collect() == []
