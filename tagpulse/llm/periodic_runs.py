"""Stretches of text that repeat with a fixed period, such as looping model output or table filler.

A run is a stretch of consecutive words in which words ``period`` apart are
equal, with no smaller period, and which no neighbouring word extends.

Runs are found from the suffixes of each text. Suffixes that share their
first words form a class; classes are united by decreasing length of the
shared prefix (the LCP), as Kruskal's algorithm unites trees. Each class keeps its
positions in order. When a union makes two positions neighbours and their
distance is small against the LCP, the text between them repeats: they seed a
run of that period. Only texts in which some five words recur are searched.
"""

from __future__ import annotations

from bisect import bisect_left, insort

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F

from tagpulse.llm.wordscan import P1, close, eights, pieces, ragged, scramble, span_hashes, utf8, words

#: A run repeats its period at least so many times and has at least so many words.
MIN_REPEATS, MIN_WORDS = 4, 6
#: In the shortest runs this many words recur a period later.
SEED_WORDS = MIN_WORDS - 1

RUNS = pa.list_(pa.struct([("start", pa.int64()), ("length", pa.int64()), ("period", pa.int64())]))
RESULT = pa.struct([("n_words", pa.int64()), ("runs", RUNS), ("collapsed", pa.string())])
RESULT_DDL = "n_words bigint, runs array<struct<start: bigint, length: bigint, period: bigint>>, collapsed string"


def _texts_with_repeats(marks: np.ndarray, first: np.ndarray) -> np.ndarray:
    """Numbers of the texts in which SEED_WORDS words recur; ``marks`` has one number for each word of a text."""
    if len(marks) <= SEED_WORDS:
        return np.zeros(0, np.int64)
    grams = marks[: len(marks) - SEED_WORDS + 1]
    for k in range(1, SEED_WORDS):
        grams = scramble(grams * P1 ^ marks[k: k + len(grams)])
    order = np.argsort(grams)
    same = np.flatnonzero(grams[order[1:]] == grams[order[:-1]])
    return np.unique(np.searchsorted(first, order[same], side="right") - 1)


def shared_prefixes(symbols: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Neighbours ``a``, ``b`` in the sorted order of all suffixes, and how many symbols both start with.

    Suffixes are sorted by prefix doubling. Only those that are still tied
    are sorted again; pairs that share fewer than SEED_WORDS symbols are left out.
    """
    n = len(symbols)
    _, rank, counts = np.unique(symbols, return_inverse=True, return_counts=True)
    begins = np.cumsum(counts) - counts
    tied = np.flatnonzero(counts[rank] > 1)
    rank = begins[rank].astype(np.int32)
    levels, step = [rank], 1
    while len(tied):
        after = tied + step
        second = np.where(after < n, rank[np.minimum(after, n - 1)], -1)
        order = np.lexsort((second, rank[tied]))
        tied, second = tied[order], second[order]
        group = rank[tied]
        new_group = np.append(True, group[1:] != group[:-1])
        new_part = new_group | np.append(True, second[1:] != second[:-1])
        place = np.arange(len(tied))
        group_begin = np.maximum.accumulate(np.where(new_group, place, 0))
        part_begin = np.maximum.accumulate(np.where(new_part, place, 0))
        rank = rank.copy()
        rank[tied] = group + part_begin - group_begin
        alone = new_part & np.append(new_part[1:], True)
        tied = np.sort(tied[~alone])
        levels.append(rank)
        step *= 2
    suffixes = np.empty(n, np.int64)
    suffixes[rank] = np.arange(n)
    a, b = suffixes[:-1], suffixes[1:]
    if len(levels) > 2:  # at level two the first four symbols are ranked
        near = levels[2][a] == levels[2][b]
        a, b = a[near], b[near]
    shared = np.zeros(len(a), np.int64)
    for level in range(len(levels) - 1, -1, -1):
        x, y = a + shared, b + shared
        inside = (x < n) & (y < n)
        same = inside & (levels[level][np.minimum(x, n - 1)] == levels[level][np.minimum(y, n - 1)])
        shared[same] += 1 << level
    enough = shared >= SEED_WORDS
    return a[enough], b[enough], shared[enough]


def seeds(a: np.ndarray, b: np.ndarray, shared: np.ndarray) -> list[tuple[int, int, int]]:
    """(period, end, start) wherever a union of suffix classes makes two positions neighbours within a run."""
    order = np.argsort(-shared, kind="stable")
    classes: dict[int, list[int]] = {}
    found = []
    times = MIN_REPEATS - 1
    for x, y, size in zip(a[order].tolist(), b[order].tolist(), shared[order].tolist()):
        few, many = classes.get(x) or [x], classes.get(y) or [y]
        if len(few) > len(many):
            few, many = many, few
        last = -1
        for i, p in enumerate(few):
            at = bisect_left(many, p)
            if at and many[at - 1] > last and (p - many[at - 1]) * times <= size:
                found.append((p - many[at - 1], p + size, many[at - 1]))
            if at < len(many) and (i + 1 == len(few) or few[i + 1] > many[at]) and (many[at] - p) * times <= size:
                found.append((many[at] - p, many[at] + size, p))
            last = p
        if len(few) < 32:
            for p in few:
                insort(many, p)
        else:
            many += few
            many.sort()
        for p in few:
            classes[p] = many
        classes[x] = classes[y] = many
    return found


def find_runs(symbols: np.ndarray) -> np.ndarray:
    """Start, length and period of each run of ``symbols``, one row each, by start, then period."""
    found = np.array(seeds(*shared_prefixes(symbols)), np.int64).reshape(-1, 3)
    if len(found):
        # All seeds of a run have its period and its end; the first is where it starts.
        found = found[np.lexsort(found.T[::-1])]
        found = found[np.append(True, (found[1:, :2] != found[:-1, :2]).any(axis=1))]
    runs = np.stack([found[:, 2], found[:, 1] - found[:, 2], found[:, 0]], axis=1)
    runs = runs[runs[:, 1] >= MIN_WORDS]
    return runs[np.lexsort((runs[:, 2], runs[:, 0]))]


def scan(texts: pa.Array) -> pa.Array:
    """Number of words, runs and collapsed text of each text."""
    data, at = utf8(close(texts))
    starts, sizes, first = words(data, at)
    text = np.repeat(np.arange(len(texts)), np.diff(first))
    marks = scramble(span_hashes(eights(data), starts, sizes) + text.astype(np.uint64) * P1)
    some = _texts_with_repeats(marks, first)
    picked = ragged(first[some], np.diff(first)[some])
    runs = find_runs(marks[picked])
    runs[:, 0] = picked[runs[:, 0]]

    drop = np.zeros(len(starts) + 1, np.int64)
    np.add.at(drop, runs[:, 0] + runs[:, 2], 1)
    np.add.at(drop, runs[:, 0] + runs[:, 1], -1)
    keep = np.flatnonzero(np.cumsum(drop[:-1]) == 0)
    # Each kept word with the byte after it, which becomes a space; the last one of a text goes.
    held = data[ragged(starts[keep], sizes[keep] + 1)]
    ends = np.cumsum(sizes[keep] + 1)
    held[ends - 1] = 32
    per_text = np.bincount(text[keep], minlength=len(texts))
    full = np.flatnonzero(per_text)
    last = ends[np.cumsum(per_text)[full] - 1] - 1
    kept = np.ones(len(held), bool)
    kept[last] = False
    size = np.zeros(len(texts), np.int64)
    size[full] = np.diff(np.append(0, last + 1)) - 1
    offsets = np.append(0, np.cumsum(size)).astype(np.int32)
    collapsed = pa.StringArray.from_buffers(len(texts), pa.py_buffer(offsets), pa.py_buffer(held[kept]))

    owner = text[runs[:, 0]] if len(runs) else np.zeros(0, np.int64)
    rows = pa.StructArray.from_arrays([pa.array(runs[:, 0] - first[owner]), pa.array(runs[:, 1]), pa.array(runs[:, 2])], fields=list(RUNS.value_type))
    bounds = np.append(0, np.cumsum(np.bincount(owner, minlength=len(texts)))).astype(np.int32)
    listed = pa.ListArray.from_arrays(pa.array(bounds), rows)
    return pa.StructArray.from_arrays([pa.array(np.diff(first)), listed.cast(RUNS), collapsed], fields=list(RESULT))


def periodic_runs(text: str | Column) -> Column:
    """Column of ``n_words``, ``runs`` (start, length, period; by start, then period) and ``collapsed``.

    Words are what stands between white space and are numbered from 0.
    ``collapsed`` has all words, one space between them, but those that a run
    repeats after its first period. A null or empty text has no words, no runs
    and collapses to an empty text. A text is searched whole, in one task, with about
    a hundred bytes for each of its words.
    """

    @F.arrow_udf(RESULT_DDL)
    def found(texts: pa.Array) -> pa.Array:
        parts = [scan(texts[a:b]) for a, b in pieces(texts)]
        return pa.concat_arrays(parts) if parts else pa.array([], RESULT)

    return found(text)
