"""Benchmark items that occur in training documents, exactly or edited.

Runs of three words of a test item are its seeds: a document that holds such
a run is aligned with the item around that place, word by word, by the method
of Smith and Waterman. The score of the best alignment, as a share of what an
exact copy gets, tells copies with changed, missing or added words from chance.

All runs that are rare are seeds, so copies are found wherever their edits
fall. A common phrase of many items would lead to alignments at every place
where it occurs, so it is left out, unless its item has too few rare runs.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tagpulse.llm.toxicity import GAP
from tagpulse.llm.wordscan import LOWER, P1, close, eights, pieces, ragged, scramble, span_hashes, utf8, words

SEED_WORDS = 3
#: What a pair of equal words adds to an alignment, and what a changed, missing or added word takes.
MATCH, MISS, GAP_COST = 2, 1, 1
#: A run is rare if it leads to at most one alignment in so many words of the corpus, or to fewer than ``FEW`` in all.
RARE, FEW = 100_000, 100
#: Alignments that count as a copy reach this share of the score of an exact one.
SIMILARITY = 0.5
#: Benchmark text searched for at once; more is searched for in further blocks.
BLOCK_BYTES = 16 << 20
#: Places to align that are held at once; a single run may exceed it.
HITS = 1 << 18

LEAKS = "array<struct<item_id: bigint, similarity: double, first_word: bigint, n_words: bigint>>"


def word_hashes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """A hash of each word, without case and punctuation, and each text's first word."""
    data, at = utf8(close(texts))
    data = LOWER[data]
    starts, sizes, first = words(data, at, GAP)
    return span_hashes(eights(data), starts, sizes), first


def runs(word: np.ndarray, first: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """A hash of every run of ``SEED_WORDS`` words within a text, and where it starts."""
    inside = np.ones(max(len(word) - SEED_WORDS + 1, 0), bool)
    for back in range(1, SEED_WORDS):
        late = first[1:] - back
        inside[late[(late >= 0) & (late < len(inside))]] = False
    start = np.flatnonzero(inside)
    out = word[start]
    for k in range(1, SEED_WORDS):
        out = scramble(out * P1 ^ word[start + k])
    return out, start


class Items:
    """A block of test items with their runs of words."""

    def __init__(self, ids: list, texts: pa.Array):
        self.ids = np.array(ids, np.int64)
        self.word, self.first = word_hashes(texts)
        run, start = runs(self.word, self.first)
        item = np.searchsorted(self.first, start, side="right") - 1
        order = np.argsort(run, kind="stable")
        self._set_seeds(run[order], start[order], item[order])

    def _set_seeds(self, seed: np.ndarray, start: np.ndarray, item: np.ndarray) -> None:
        """Seeds in order of their hash, with the places where they start and their items."""
        self.seed, self.seed_start, self.seed_item = seed, start, item
        self.maybe = np.zeros(1 << 20, bool)
        self.maybe[seed >> np.uint64(44)] = True

    def keep_rare(self, often: np.ndarray, n_words: int) -> None:
        """Keep rare seeds, and those in the rarer half of an item's runs, as far as they occur at all.

        ``often`` says how often each seed occurs in the corpus of ``n_words`` words.
        """
        first = np.searchsorted(self.seed, self.seed)
        shared = np.searchsorted(self.seed, self.seed, side="right") - first
        cost = often[first] * shared  # alignments that the seed leads to, with all items that share it
        order = np.lexsort((cost, self.seed_item))
        n_runs, item = np.bincount(self.seed_item, minlength=len(self.ids)), self.seed_item[order]
        place = np.arange(len(order)) - np.searchsorted(item, item)
        half = np.zeros(len(order), bool)
        half[order] = 2 * place < n_runs[item]
        keep = (cost > 0) & (half | (cost < FEW) | (cost * RARE <= n_words))
        self._set_seeds(self.seed[keep], self.seed_start[keep], self.seed_item[keep])

    def hits(self, run: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """All pairs of a run (by place in ``run``) and a seed that are equal, about ``HITS`` at a time."""
        found = np.flatnonzero(self.maybe[run >> np.uint64(44)])
        low, high = (np.searchsorted(self.seed, run[found], side=side) for side in ("left", "right"))
        found, low, n = found[high > low], low[high > low], (high - low)[high > low]
        if not len(found):
            return
        edges = np.flatnonzero(np.diff(np.cumsum(n) // HITS)) + 1
        for place, at, often in zip(*(np.split(x, edges) for x in (found, low, n))):
            yield np.repeat(place, often), ragged(at, often)


def seed_counts(docs: DataFrame, text_col: str, items) -> tuple[np.ndarray, int]:
    """How often each seed of a broadcast block of items occurs in all texts (at its first place among equal ones), and their words."""

    def counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seed, maybe, n_words = items.value.seed, items.value.maybe, 0
        total = np.zeros(len(seed), np.int64)
        for batch in batches:
            for a, b in pieces(batch["text"]):
                word, first = word_hashes(batch["text"][a:b])
                n_words += len(word)
                run = runs(word, first)[0]
                run = run[maybe[run >> np.uint64(44)]]
                at = np.searchsorted(seed, run)
                at = at[(at < len(seed)) & (seed[np.minimum(at, len(seed) - 1)] == run)] if len(seed) else at[:0]
                np.add.at(total, at, 1)
        found = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(np.append(-1, found)), pa.array(np.append(n_words, total[found]))], ["seed", "n"])

    # One row for each run of the block at most.
    rows = docs.select(F.col(text_col).alias("text")).mapInArrow(counted, "seed bigint, n bigint") \
        .groupBy("seed").agg(F.sum("n").alias("n")).toArrow()
    seed, n = rows["seed"].to_numpy(), rows["n"].to_numpy()
    often = np.zeros(len(items.value.seed), np.int64)
    often[seed[seed >= 0]] = n[seed >= 0]
    return often, int(n[seed < 0].sum())


def alignments(item: np.ndarray, text: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Score and last word (in ``text``) of the best local alignment of each row of ``item`` with the same row of ``text``.

    Zeros fill up shorter rows of ``item``, ones those of ``text``; they match nothing.
    """
    n, width = text.shape
    steps = np.arange(width) * GAP_COST
    above, best, where = np.zeros((n, width + 1), np.int32), np.zeros(n, np.int32), np.zeros(n, np.int64)
    for i in range(item.shape[1]):
        now = np.where(text == item[:, i: i + 1], MATCH, -MISS) + above[:, :-1]
        now = np.maximum(np.maximum(now, above[:, 1:] - GAP_COST), 0)
        # Words added in the text: the best cell on the left, less the cost of the way.
        now = np.maximum.accumulate(now + steps, axis=1) - steps
        at = now.argmax(1)
        top = now[np.arange(n), at]
        where, best = np.where(top > best, at, where), np.maximum(top, best)
        above[:, 1:] = now
    return best, where


def search(items: Items, texts: pa.Array, similarity: float) -> list[list[dict]]:
    """The items found in each text, each once with its best alignment."""
    out: list[list[dict]] = [[] for _ in range(len(texts))]
    word, first = word_hashes(texts)
    run, start = runs(word, first)
    for place, seed in items.hits(run):
        text = np.searchsorted(first, start[place], side="right") - 1
        item = items.seed_item[seed]
        begin = start[place] - (items.seed_start[seed] - items.first[item])  # where the item would start
        size = np.diff(items.first)[item]
        # One alignment for all seeds that put the item at about the same place.
        key = np.unique(np.stack([text, item, begin // np.maximum(size // 4, 1)], 1), axis=0, return_index=True)[1]
        text, item, begin, size = text[key], item[key], begin[key], size[key]
        order = np.argsort(size, kind="stable")
        for part in np.array_split(order, -(-len(order) // 2000)):
            long = int(size[part].max())
            slack = long // 2
            low = begin[part, None] - slack + np.arange(long + 2 * slack)
            inside = (low >= first[text[part], None]) & (low < first[text[part] + 1, None])
            there = np.where(inside, word[np.clip(low, 0, len(word) - 1)], np.uint64(1))
            at = items.first[item[part], None] + np.arange(long)
            ours = np.where(np.arange(long) < size[part, None], items.word[np.clip(at, 0, len(items.word) - 1)], np.uint64(0))
            score, last = alignments(ours, there)
            hit = np.flatnonzero(score >= similarity * MATCH * size[part])
            if not len(hit):
                continue
            # Aligned backwards from its last word, a copy ends where it starts.
            begun = np.where(np.arange(there.shape[1]) <= last[hit, None], there[hit], np.uint64(1))[:, ::-1]
            begins = dict(zip(hit.tolist(), (there.shape[1] - 1 - alignments(ours[hit, ::-1], begun)[1]).tolist()))
            for k, start_at in begins.items():
                row, which = int(text[part[k]]), int(item[part[k]])
                found = {"item_id": int(items.ids[which]), "similarity": float(score[k] / (MATCH * size[part[k]]))}
                found |= {"first_word": int(low[k, start_at] - first[row]), "n_words": int(last[k]) + 1 - start_at}
                same = next((x for x in out[row] if x["item_id"] == found["item_id"]), None)
                if same is None:
                    out[row].append(found)
                elif found["similarity"] > same["similarity"]:
                    same |= found
    return out


def _search_column(text_col: str, items, similarity: float) -> Column:
    """Column of what :func:`search` finds of a broadcast block of items."""

    @F.arrow_udf(LEAKS)
    def searched(texts: pa.Array) -> pa.Array:
        rows = [row for a, b in pieces(texts) for row in search(items.value, texts[a:b], similarity)]
        return pa.array(rows, pa.list_(pa.struct([("item_id", pa.int64()), ("similarity", pa.float64()),
                                                  ("first_word", pa.int64()), ("n_words", pa.int64())])))

    return searched(text_col)


def leaked_items(docs: DataFrame, benchmark: DataFrame, text_col: str = "text", similarity: float = SIMILARITY) -> Column:
    """Column of the benchmark items that each text of ``docs`` holds a copy of.

    ``benchmark`` has ``item_id`` and ``text``. An item of fewer than three
    words is never found, nor is a copy without three unchanged words in a row; null ids and texts of items are left out, repeated
    items count once. Null and empty documents hold nothing. The benchmark
    is searched for in blocks of bounded size, so it may be of any length.
    """
    items = benchmark.select(F.col("item_id").cast("bigint"), "text").dropna().distinct()
    size = items.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    blocks, found, context = -(-size // BLOCK_BYTES), [], docs.sparkSession.sparkContext
    for block in range(blocks):
        rows = items.filter(F.pmod(F.xxhash64("item_id", "text"), F.lit(blocks)) == block).orderBy("item_id", "text").toPandas()
        held = Items(rows["item_id"].tolist(), pa.array(rows["text"].tolist(), pa.string()))
        draft = context.broadcast(held)
        often, n_words = seed_counts(docs, text_col, draft)
        draft.unpersist()
        held.keep_rare(often, n_words)
        found.append(_search_column(text_col, context.broadcast(held), similarity))
    return F.concat(*found) if found else F.array().cast(LEAKS)
