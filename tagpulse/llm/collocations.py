"""Phrases whose words stand together far more often than chance would have it.

Phrases grow by one word a pass. Each pass pairs up neighbouring phrases
that are frequent themselves, so a phrase of three words is a pair of
overlapping pairs. Tasks count pairs by direct address: the most frequent
phrases are numbered by rank, the square of all pairs of ranks is cut into
tiles, and each tile with many pairs is counted in a dense array. Thin tiles
and pairs of rarer phrases are sorted and counted in coordinate form. Spark
adds up the tasks' counts, and frequent pairs are ranked anew for the next pass.

What tasks are sent has a fixed size: the ranks of the most frequent
phrases, and a bit map of all frequent ones. A phrase that the map takes for
frequent by chance is counted and dropped later, so counts are exact.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tagpulse.llm.wordscan import LOWER, P1, close, eights, pieces, ragged, scramble, span_hashes, utf8, words
from tagpulse.operators.joins import broadcast_if_small
from tagpulse.operators.ranking import top_n_per_group
from tagpulse.session import checkpoint_root

MIN_COUNT, MAX_WORDS, TOP = 100, 5, 2000
UNKNOWN_LANGUAGE = "und"

#: Ranked phrases, and ranks along a side of a tile. A tile is dense with at least one pair in so many cells.
RANKED, TILE, CELLS_A_PAIR = 4096, 1024, 8
#: Two to this power is the number of bits in the map of frequent phrases.
MAP_BITS = 26
#: Pairs, or words, that a task holds before it counts them.
HELD = 3_000_000

#: Bytes that end a piece, and those that stand between words.
IS_BREAK = np.zeros(256, bool)
IS_BREAK[[*b".,;:!?\n\x0b\x0c\r"]] = True
IS_GAP = IS_BREAK.copy()
IS_GAP[[9, 32]] = True


def pair_code(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """The 64-bit name of the phrase that starts with phrase ``a`` and ends with phrase ``b``."""
    return scramble(scramble(a) * P1 ^ b)


def _scanned(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
    """For the texts of columns ``lang``, ``text``: bytes, starts and sizes of words, their codes, pieces and languages."""
    for batch in batches:
        lang, text = batch.column(0), batch.column(1)
        for begin, end in pieces(text):
            names = lang[begin:end].dictionary_encode()
            seeds = np.array([xxhash.xxh64_intdigest(x.encode()) for x in names.dictionary.to_pylist()], np.uint64)
            data, at = utf8(close(text[begin:end]))
            data = LOWER[data]
            starts, sizes, first = words(data, at, IS_GAP)
            which = np.repeat(names.indices.to_numpy(), np.diff(first))
            codes = scramble(span_hashes(eights(data), starts, sizes) ^ seeds[which])
            yield data, starts, sizes, codes, np.cumsum(IS_BREAK[data])[starts], which, names.dictionary


def _count_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """``lang``, ``word``, ``code`` and ``n`` of each word, and one row without a word for all words of a language."""
    for data, starts, sizes, codes, _, which, names in _scanned(batches):
        code, one, n = np.unique(codes, return_index=True, return_counts=True)
        ends = np.append(0, np.cumsum(sizes[one])).astype(np.int32)
        found = pa.StringArray.from_buffers(len(one), pa.py_buffer(ends), pa.py_buffer(data[ragged(starts[one], sizes[one])]))
        total = np.bincount(which, minlength=len(names))
        yield pa.record_batch({
            "lang": pa.concat_arrays([names.take(pa.array(which[one])), names]),
            "word": pa.concat_arrays([found, pa.nulls(len(names), pa.string())]),
            "code": np.append(code.view(np.int64), np.zeros(len(names), np.int64)),
            "n": np.append(n, total).astype(np.int64)})


def count_pairs(a: np.ndarray, b: np.ndarray, ranked: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Each distinct pair of codes and how often it occurs; ``ranked`` has the most frequent codes, most frequent first."""
    out = []
    order = np.argsort(ranked)
    ordered = ranked[order]
    rest = np.ones(len(a), bool)
    if len(ranked):
        places = [np.minimum(np.searchsorted(ordered, side), len(ranked) - 1) for side in (a, b)]
        both = np.flatnonzero((ordered[places[0]] == a) & (ordered[places[1]] == b))
        x, y = order[places[0][both]], order[places[1][both]]
        across = -(-len(ranked) // TILE)
        tile = x // TILE * across + y // TILE
        for dense in np.flatnonzero(np.bincount(tile) * CELLS_A_PAIR >= TILE * TILE).tolist():
            inside = np.flatnonzero(tile == dense)
            row, column = dense // across * TILE, dense % across * TILE
            counts = np.bincount((x[inside] - row) * TILE + y[inside] - column, minlength=TILE * TILE)
            cells = np.flatnonzero(counts)
            out.append((ranked[row + cells // TILE], ranked[column + cells % TILE], counts[cells]))
            rest[both[inside]] = False
    a, b = a[rest], b[rest]
    _, one, n = np.unique(pair_code(a, b), return_index=True, return_counts=True)
    out.append((a[one], b[one], n))
    return tuple(np.concatenate(part) for part in zip(*out))


def _pair_counter(length: int, known):
    """Counts phrases of ``length`` words as pairs ``a``, ``b`` of frequent phrases one word shorter."""

    def rows(held: list[tuple[np.ndarray, np.ndarray]], ranked: np.ndarray) -> pa.RecordBatch:
        a, b, n = count_pairs(*(np.concatenate(side) for side in zip(*held)), ranked)
        return pa.record_batch({"a": a.view(np.int64), "b": b.view(np.int64), "n": n.astype(np.int64)})

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        ranked, bits = known.value
        held, size = [], 0
        for _, _, _, codes, piece, _, _ in _scanned(batches):
            for _ in range(length - 2):
                codes = pair_code(codes[:-1], codes[1:])
            slot = codes >> np.uint64(64 - MAP_BITS)
            frequent = (bits[(slot >> np.uint64(3)).astype(np.int64)] >> (slot & np.uint64(7)).astype(np.uint8) & 1).astype(bool)
            at = np.flatnonzero(frequent[:-1] & frequent[1:] & (piece[: max(0, len(piece) - length + 1)] == piece[length - 1:]))
            held.append((codes[at], codes[at + 1]))
            size += len(at)
            if size >= HELD:
                yield rows(held, ranked)
                held, size = [], 0
        if size:
            yield rows(held, ranked)

    return count


def _known(frequent: DataFrame):
    """The most frequent codes in order of frequency, and the bit map of all, for every task."""
    top = frequent.orderBy(F.desc("n"), "code").limit(RANKED).select("code").toPandas()["code"]
    slot = frequent.select(F.shiftrightunsigned("code", 64 - MAP_BITS).cast("int").alias("slot"))
    marks = slot.groupBy(F.shiftright("slot", 3).alias("byte")).agg(F.expr("bit_or(shiftleft(1, slot & 7))").alias("bits")).toPandas()
    bits = np.zeros(1 << MAP_BITS - 3, np.uint8)
    bits[marks["byte"].to_numpy(np.int64)] = marks["bits"].to_numpy(np.uint8)
    return frequent.sparkSession.sparkContext.broadcast((top.to_numpy(np.int64).view(np.uint64), bits))


def _codes(a: pa.Array, b: pa.Array) -> pa.Array:
    return pa.array(pair_code(*(x.to_numpy().view(np.uint64) for x in (a, b))).view(np.int64))


def frequent_phrases(docs: DataFrame, text_col: str = "text", lang_col: str = "lang",
                     min_count: int = MIN_COUNT, max_words: int = MAX_WORDS) -> tuple[DataFrame, list[DataFrame]]:
    """How many words each language has, and for each number of words the phrases that occur often.

    Phrase tables have ``lang``, ``phrase``, ``code``, ``n`` (occurrences),
    ``a`` and ``b`` (codes of the phrase without its last and first word), and
    ``heads`` and ``tails``, the counts of its first and last 1, 2, ... words.
    """
    checkpoint_root(docs.sparkSession)
    texts = docs.select(F.coalesce(F.col(lang_col), F.lit(UNKNOWN_LANGUAGE)).alias("lang"), F.col(text_col).alias("text"))
    counted = texts.mapInArrow(_count_words, "lang string, word string, code bigint, n bigint") \
        .groupBy("lang", "word", "code").agg(F.sum("n").alias("n")).filter(F.col("word").isNull() | (F.col("n") >= min_count)).checkpoint()
    totals = counted.filter("word is null").select("lang", F.col("n").alias("n_words"))
    none = F.lit(None).cast("bigint")
    found = [counted.filter("word is not null").select(
        "lang", F.col("word").alias("phrase"), "code", "n", none.alias("a"), none.alias("b"), F.array("n").alias("heads"), F.array("n").alias("tails"))]
    for length in range(2, max_words + 1):
        shorter = found[-1]
        known = _known(shorter)
        pairs = texts.mapInArrow(_pair_counter(length, known), "a bigint, b bigint, n bigint") \
            .groupBy("a", "b").agg(F.sum("n").alias("n")).filter(F.col("n") >= min_count) \
            .withColumn("code", F.arrow_udf(_codes, "bigint")("a", "b")).checkpoint()
        first = shorter.select("lang", F.col("code").alias("a"), F.col("phrase").alias("first"), "heads")
        last = shorter.select(F.col("code").alias("b"), F.substring_index("phrase", " ", -1).alias("last"), "tails")
        found.append(pairs.join(broadcast_if_small(first), "a").join(broadcast_if_small(last), "b").select(
            "lang", F.concat_ws(" ", "first", "last").alias("phrase"), "code", "n", "a", "b",
            F.concat("heads", F.array("n")).alias("heads"), F.concat("tails", F.array("n")).alias("tails")).checkpoint())
        known.unpersist()
    return totals, found


def _score(length: int) -> F.Column:
    """The lowest score of all cuts of a phrase, with the number of words before the cut and the counts of both sides."""
    wide = lambda x: x.cast("decimal(18,0)")
    cuts = []
    for k in range(1, length):
        l, r = F.col("heads")[k - 1], F.col("tails")[length - k - 1]
        score = F.call_function("div", wide(1000 * F.col("n")) * wide(F.col("n_words")), wide(l) * wide(r))
        cuts.append(F.struct(score.alias("score"), F.lit(k).alias("k"), l.alias("l"), r.alias("r")))
    return F.array_min(F.array(*cuts))


def collocations(docs: DataFrame, text_col: str = "text", lang_col: str = "lang",
                 min_count: int = MIN_COUNT, max_words: int = MAX_WORDS, top: int = TOP) -> DataFrame:
    """The ``top`` phrases of each language by how much more often they occur than their parts would by chance.

    Words are what stands between white space and the signs ``.,;:!?``, with A-Z in
    lower case; phrases don't reach over signs or line ends. A phrase is cut in two where
    that explains it best, and scores 1000 * n * n_words / (l * r), where l and r
    count both parts. One that hardly occurs outside a longer one is left out.

    Columns: ``lang`` (``und`` where null), ``rank``, ``phrase``, ``n``, ``l``, ``r``, ``n_words``, ``score``.
    Null and empty texts have no words; repeated rows count each time. An empty table gives no rows.
    """
    totals, found = frequent_phrases(docs, text_col, lang_col, min_count, max_words)
    scored = None
    for length in range(2, max_words + 1):
        phrases = found[length - 1]
        if length < max_words:
            longer = found[length]
            around = longer.select(F.col("a").alias("code"), "n").unionByName(longer.select(F.col("b").alias("code"), "n")) \
                .groupBy("code").agg(F.max("n").alias("around"))
            phrases = phrases.join(broadcast_if_small(around), "code", "left").filter("around is null or around < n")
        rows = phrases.join(broadcast_if_small(totals), "lang").withColumn("cut", _score(length)).select("lang", "phrase", "n", "cut.l", "cut.r", "n_words", "cut.score")
        scored = rows if scored is None else scored.unionByName(rows)
    return top_n_per_group(scored, ["lang"], [F.desc("score"), F.desc("n"), F.asc("phrase")], top)
