"""Near-duplicate documents by SimHash fingerprints that differ in few bits.

A fingerprint is 64 bits long: each is set when it is set in more than half
of the XXH64 hashes of the text's word shingles. Two fingerprints within
``max_bits`` of each other are found by meeting in the middle: each
*distinct* fingerprint is written out once for every value within half that
distance, and two fingerprints are linked where they share such a value.
A value has at most as many distinct fingerprints near it as there are
values near a fingerprint, so no group grows with the data, however many
documents share a text.
"""

from __future__ import annotations

from itertools import combinations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tagpulse.llm.wordscan import IS_SPACE, LOWER, close, eights, pieces, utf8, xxh64
from tagpulse.operators.components import connected_components
from tagpulse.session import checkpoint_root

SHINGLE_WORDS = 3
MAX_BITS = 2
#: At most this many one-bit counts are added up in a byte.
RUN = 255


def _majority(hashes: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """Per text, the bits set in over half of its hashes, which lie one text after another."""
    out = np.zeros(len(counts), np.uint64)
    full = np.flatnonzero(counts)
    if not len(full):
        return out
    n = counts[full]
    runs = -(-n // RUN)
    first_run = np.cumsum(runs) - runs
    starts = np.repeat(np.cumsum(n) - n - first_run * RUN, runs) + np.arange(runs.sum()) * RUN
    ones = np.uint64(0x0101010101010101)
    for shift in range(8):
        sums = np.add.reduceat(hashes >> np.uint64(shift) & ones, starts)
        per_byte = np.add.reduceat(sums.view(np.uint8).reshape(-1, 8).astype(np.int64), first_run, axis=0)
        for byte in range(8):
            out[full] |= (2 * per_byte[:, byte] > n).astype(np.uint64) << np.uint64(8 * byte + shift)
    return out


def simhashes(texts: pa.Array, shingle_words: int = SHINGLE_WORDS) -> np.ndarray:
    """The fingerprint of each text; a text without words has fingerprint 0."""
    data, at = utf8(close(texts))
    size = int(at[-1])
    data = LOWER[data]
    solid = ~IS_SPACE[data[:size]]
    after_word = np.zeros(size, bool)
    after_word[1:] = solid[:-1] & ~solid[1:]
    # One space after each word and nothing else between them.
    joined = np.concatenate([np.where(solid, data[:size], 32)[solid | after_word], np.zeros(40, np.uint8)]).astype(np.uint8)
    ends = np.flatnonzero(joined == 32)
    starts = np.concatenate([[0], ends[:-1] + 1]) if len(ends) else ends
    first = np.concatenate([[0], np.cumsum(after_word)])[at]
    n_words = np.diff(first)
    counts = np.where(n_words >= shingle_words, n_words - shingle_words + 1, np.minimum(n_words, 1))
    text = np.repeat(np.arange(len(counts)), counts)
    begin = first[text] + np.arange(len(text)) - np.repeat(np.cumsum(counts) - counts, counts)
    last = np.minimum(begin + shingle_words, first[text + 1]) - 1
    hashes = xxh64(joined, eights(joined), starts[begin], ends[last] - starts[begin])
    return _majority(hashes, counts)


def simhash(text: str, shingle_words: int = SHINGLE_WORDS):
    """Column of the 64-bit fingerprints of column ``text``."""

    @F.arrow_udf("bigint")
    def fingerprint(texts: pa.Array) -> pa.Array:
        parts = [simhashes(texts[a:b], shingle_words) for a, b in pieces(texts)]
        return pa.array(np.concatenate(parts).view(np.int64) if parts else [], pa.int64())

    return fingerprint(text)


def near_links(fingerprints: DataFrame, max_bits: int = MAX_BITS) -> DataFrame:
    """Pairs ``a``, ``b`` that connect all distinct fingerprints within ``max_bits`` of each other.

    Fingerprints that share a value are all within ``max_bits`` of each
    other, so linking each to the next one connects them; pairs that follow
    from others are not written out. ``max_bits`` is even.
    """
    if max_bits % 2:
        raise ValueError("max_bits must be even: fingerprints meet halfway")
    near = [sum(1 << b for b in bits) for k in range(max_bits // 2 + 1) for bits in combinations(range(64), k)]
    flips = F.array(*(F.lit(x - (1 << 64) if x >> 63 else x) for x in near))
    balls = fingerprints.select("fingerprint", F.explode(flips).alias("flip")) \
        .select("fingerprint", F.col("fingerprint").bitwiseXOR(F.col("flip")).alias("meeting"))
    before = F.lag("fingerprint").over(Window.partitionBy("meeting").orderBy("fingerprint"))
    return balls.select(before.alias("a"), F.col("fingerprint").alias("b")) \
        .filter(F.bit_count(F.col("a").bitwiseXOR(F.col("b"))) <= max_bits).distinct()


def near_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                    shingle_words: int = SHINGLE_WORDS, max_bits: int = MAX_BITS) -> DataFrame:
    """One row per document: its id, ``fingerprint`` and ``component_id``.

    ``component_id`` is the smallest id that can be reached over links
    between fingerprints at most ``max_bits`` apart. Null and empty texts
    have fingerprint 0 and are linked like any other. Repeated rows stay, in
    one component; a null id never names a component unless no member has an id.
    """
    checkpoint_root(docs.sparkSession)
    marked = docs.select(F.col(id_col).alias("id"), simhash(text_col, shingle_words).alias("fingerprint")).checkpoint()
    distinct = marked.groupBy("fingerprint").agg(F.min("id").alias("least_id"))
    groups = connected_components(near_links(distinct, max_bits), "a", "b") \
        .join(distinct.withColumnRenamed("fingerprint", "node"), "node")
    named = groups.join(groups.groupBy("component").agg(F.min("least_id").alias("component_id")), "component")
    named = distinct.join(named.select(F.col("node").alias("fingerprint"), "component_id"), "fingerprint", "left") \
        .select("fingerprint", F.coalesce("component_id", "least_id").alias("component_id"))
    return marked.join(named, "fingerprint").select(F.col("id").alias(id_col), "fingerprint", "component_id")
