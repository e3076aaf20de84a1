"""Collocations against counting every phrase in a dictionary, over texts made up for the test."""

from __future__ import annotations

import random
import re
from collections import Counter, defaultdict

import numpy as np
import pytest

from tagpulse.llm import collocations

VOCABULARY = ["a", "B", "c", "dé", "日本", "e_f", "x-y", "don't", *(f"w{i}" for i in range(40))]


def plain(rows, min_count, max_words, top):
    counts, n_words, out = defaultdict(Counter), Counter(), []
    for lang, text in rows:
        lang = "und" if lang is None else lang
        lowered = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
        for piece in re.split("[.,;:!?\n-\r]", lowered):
            words = re.findall("[^ \t]+", piece)
            n_words[lang] += len(words)
            counts[lang].update(tuple(words[i: i + k]) for k in range(1, max_words + 1) for i in range(len(words) - k + 1))
    for lang, count in counts.items():
        often = {p: n for p, n in count.items() if len(p) > 1 and n >= min_count}
        inside = {p[i:j] for p, n in often.items() for i in range(len(p)) for j in range(i + 2, len(p) + 1) if p[i:j] != p and n >= count[p[i:j]]}
        ranked = []
        for phrase in often.keys() - inside:
            n = often[phrase]
            score, k = min((1000 * n * n_words[lang] // (count[phrase[:k]] * count[phrase[k:]]), k) for k in range(1, len(phrase)))
            ranked.append((-score, -n, " ".join(phrase).encode(), count[phrase[:k]], count[phrase[k:]]))
        out += [(lang, i, p.decode(), -n, l, r, n_words[lang], -s) for i, (s, n, p, l, r) in enumerate(sorted(ranked)[:top], 1)]
    return sorted(out)


@pytest.fixture(scope="module")
def rows():
    rng = random.Random(3)
    out = []
    for _ in range(250):
        words = []
        for _ in range(rng.randint(0, 60)):
            words.append(VOCABULARY[min(int(rng.expovariate(0.25)), len(VOCABULARY) - 1)] + rng.choice([""] * 8 + [".", ", ", "\n", "!?"]))
            if rng.random() < 0.1:
                words.append("new york City hall")
        out.append((rng.choice(["en", "en", "de", None, ""]), rng.choice([" ", "  ", "\t "]).join(words)))
    return [*out, out[0], (None, None), ("en", ""), ("xx", "   ")]


@pytest.mark.parametrize("min_count, max_words, top", [(5, 5, 2000), (8, 3, 10)])
def test_phrases_match_plain_counts(spark, rows, min_count, max_words, top):
    docs = spark.createDataFrame([(*row, 1, "x") for row in rows], "lang string, text string, n int, phrase string")
    found = collocations.collocations(docs, min_count=min_count, max_words=max_words, top=top)
    got = sorted((r["lang"], r["rank"], r["phrase"], r["n"], r["l"], r["r"], r["n_words"], r["score"]) for r in found.collect())
    assert got == plain(rows, min_count, max_words, top)


def test_dense_and_thin_tiles_count_alike(monkeypatch):
    monkeypatch.setattr(collocations, "TILE", 8)
    rng = np.random.default_rng(1)
    codes = rng.integers(0, 1 << 63, 60).astype(np.uint64)
    a, b = (codes[np.minimum(rng.exponential(6, 5000).astype(int), 59)] for _ in range(2))
    expected = Counter(zip(a.tolist(), b.tolist()))
    for n_ranked in (0, 5, 30):
        x, y, n = collocations.count_pairs(a, b, codes[:n_ranked])
        assert len(x) == len(expected) and dict(zip(zip(x.tolist(), y.tolist()), n.tolist())) == expected


def test_an_empty_table_has_no_phrases(spark):
    assert collocations.collocations(spark.createDataFrame([], "lang string, text string")).collect() == []
