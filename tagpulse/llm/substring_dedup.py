"""Removal of passages that an earlier document has already.

A word goes when it lies in a window of consecutive words that also starts
in a document with a smaller id. Windows are compared in two exchanges
between *blocks* of documents, each small enough for one task, and *buckets*
of hashes:

1. each block sends the distinct keys of its windows (see
   :mod:`tagpulse.llm.recompression`; several windows share one) and learns
   which keys other blocks have too;
2. for windows with a shared key it sends the hash of the whole window with
   the smallest id that has it, and learns of smaller ones elsewhere.

A block sends each hash once, however many of its documents share it, so a
passage that half of the corpus repeats is no larger anywhere than a rare one.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema

from tagpulse.llm.recompression import window_keys
from tagpulse.llm.wordscan import U64, close, eights, ragged, span_hashes, utf8, words

WINDOW = 13
#: Text that a task holds at once.
BLOCK_BYTES = 4 << 20
LAST = np.iinfo(np.int64).max

SENT = pa.schema([("bucket", pa.int64()), ("block", pa.int64()), ("hashes", pa.binary()), ("ids", pa.binary())])
ANSWER = pa.schema([("block", pa.int64()), ("hashes", pa.binary()), ("ids", pa.binary())])
SENT_DDL, ANSWER_DDL = "bucket bigint, block bigint, hashes binary, ids binary", "block bigint, hashes binary, ids binary"


def _scan(table: pa.Table, size: int, keys: bool = True) -> tuple:
    """The bytes and words of a block's texts, its windows (``keys``: with their keys), and the id of the document of each window."""
    data, at = utf8(close(table["text"].combine_chunks()))
    starts, sizes, first = words(data, at)
    start, whole, key = window_keys(span_hashes(eights(data), starts, sizes), first, size, keys)
    ids = table["id"].combine_chunks().fill_null(LAST).to_numpy()
    owner = ids[np.searchsorted(first, start, side="right") - 1] if len(start) else np.zeros(0, np.int64)
    return (data, at), (starts, sizes, first), (start, whole, key), ids, owner


def _least(hashes: np.ndarray, ids: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Each distinct hash with its smallest id."""
    order = np.argsort(hashes, kind="stable")
    hashes, ids = hashes[order], ids[order]
    new = np.flatnonzero(np.append(True, hashes[1:] != hashes[:-1])) if len(hashes) else np.zeros(0, np.int64)
    return hashes[new], np.minimum.reduceat(ids, new) if len(new) else ids


def _cells(column: pa.ChunkedArray, kind: str) -> np.ndarray:
    return np.concatenate([np.frombuffer(x.as_buffer(), kind) for x in column] or [np.zeros(0, kind)])


def _send(block: int, hashes: np.ndarray, ids: np.ndarray, buckets: int) -> pa.Table:
    """A row for each bucket that has any of the sorted ``hashes``."""
    edges = np.searchsorted(hashes, (np.arange(1, buckets, dtype=object) * (1 << 64) // buckets).astype(np.uint64))
    edges = np.concatenate([[0], edges, [len(hashes)]])
    used = np.flatnonzero(np.diff(edges))
    cut = lambda values: pa.array([values[edges[i]: edges[i + 1]].tobytes() for i in used.tolist()], pa.binary())
    return pa.Table.from_arrays([pa.array(used), pa.array(np.full(len(used), block)), cut(hashes), cut(ids)], schema=SENT)


def _meet(table: pa.Table, smaller: bool) -> pa.Table:
    """Tell each block which of its hashes other blocks have too; with ``smaller``, only where an id is below its own."""
    blocks = table["block"].to_numpy()
    counts = np.array([len(x.as_buffer()) // 8 for x in table["hashes"]])
    hashes, ids, row = _cells(table["hashes"], "<u8"), _cells(table["ids"], "<i8"), np.repeat(np.arange(len(blocks)), counts)
    if not len(ids):
        ids = np.zeros(len(hashes), np.int64)
    order = np.argsort(hashes, kind="stable")
    new = np.append(True, hashes[order][1:] != hashes[order][:-1])
    group, begin = np.cumsum(new) - 1, np.flatnonzero(new)
    least = np.empty_like(ids)
    least[order] = np.minimum.reduceat(ids[order], begin)[group]
    many = np.empty(len(hashes), bool)
    many[order] = np.diff(np.append(begin, len(hashes)))[group] > 1
    tell = least < ids if smaller else many
    edges = np.append(0, np.cumsum(np.bincount(row[tell], minlength=len(blocks))))
    used = np.flatnonzero(np.diff(edges))
    cut = lambda values: pa.array([values[edges[i]: edges[i + 1]].tobytes() for i in used.tolist()], pa.binary())
    return pa.Table.from_arrays([pa.array(blocks[used]), cut(hashes[tell]), cut(least[tell] if smaller else np.zeros(0, np.int64))], schema=ANSWER)


def _kept(data: np.ndarray, starts: np.ndarray, sizes: np.ndarray, first: np.ndarray, keep: np.ndarray) -> pa.Array:
    """The kept words of each text, joined by one space."""
    who = np.flatnonzero(keep)
    edges = np.searchsorted(who, first)
    length = sizes[who] + 1
    length[edges[1:][np.diff(edges) > 0] - 1] -= 1  # no space after the last word
    out = data[ragged(starts[who], length)]
    ends = np.cumsum(length)
    out[(ends - 1)[length > sizes[who]]] = 32
    at = np.append(0, ends)[edges].astype(np.int32)
    return pa.Array.from_buffers(pa.string(), len(first) - 1, [None, pa.py_buffer(at), pa.py_buffer(out)])


def _laid_out(data: np.ndarray, at: np.ndarray, starts: np.ndarray, keep: np.ndarray) -> pa.Array:
    """Each text as it was, but for the removed words and the white space after them."""
    keeps = np.ones(int(at[-1]) + 1, np.int8)
    edges = np.append(starts, at[-1])
    gone = np.flatnonzero(~keep)
    # A removed word reaches up to the next word, but not into the next text.
    until = np.minimum(edges[gone + 1], at[np.searchsorted(at, starts[gone], side="right")])
    keeps[ragged(starts[gone], until - starts[gone])] = 0
    keeps[at[1:] - 1] = 0  # the line feed that closes each text
    ends = np.append(0, np.cumsum(keeps[:-1], dtype=np.int64))[at].astype(np.int32)
    return pa.Array.from_buffers(pa.string(), len(at) - 1, [None, pa.py_buffer(ends), pa.py_buffer(data[: at[-1]][keeps[:-1] == 1])])


def remove_repeats(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", window: int = WINDOW,
                   layout: bool = False) -> DataFrame:
    """``docs`` with the words left in each text, and ``n_words`` and ``n_removed``.

    The words left are joined by single spaces; with ``layout`` the white
    space between them stays, and a text that loses nothing is unchanged.
    Words are runs of anything but white space. Other columns stay as they
    are, but for any named ``n_words`` or ``n_removed``, which are replaced. A null text becomes an empty one; a document without an id comes
    after all others; documents with equal ids take nothing from each other.
    """
    spark = docs.sparkSession
    total = docs.agg(F.sum(F.octet_length(text_col))).first()[0] or 0
    blocks, buckets = total // BLOCK_BYTES + 1, total // (8 * BLOCK_BYTES) + 4
    rest = [c for c in docs.columns if c not in (id_col, text_col)]
    dealt = docs.select(
        F.pmod(F.xxhash64(F.col(id_col), F.octet_length(text_col)), F.lit(blocks)).alias("block"),
        F.col(id_col).cast("bigint").alias("id"), F.col(text_col).alias("text"),
        F.struct(*(F.col(f"`{c}`").alias(f"c{i}") for i, c in enumerate(rest)), F.lit(0).alias("end")).alias("rest"))

    def keys(table: pa.Table) -> pa.Table:
        _, _, (_, _, key), _, _ = _scan(table, window)
        return _send(table["block"][0].as_py(), np.unique(key), np.zeros(0, np.int64), buckets)

    def shared_windows(table: pa.Table, answers: pa.Table) -> pa.Table:
        if not len(table):
            return SENT.empty_table()
        _, _, (_, whole, key), _, owner = _scan(table, window)
        told = np.sort(_cells(answers["hashes"], "<u8"))
        shared = _among(key, told)
        return _send(table["block"][0].as_py(), *_least(whole[shared], owner[shared]), buckets)

    def cleaned(table: pa.Table, answers: pa.Table) -> pa.Table:
        if not len(table):
            return result.empty_table()
        (data, at), (starts, sizes, first), (start, whole, _), ids, owner = _scan(table, window, keys=False)
        known, least = _least(np.concatenate([whole, _cells(answers["hashes"], "<u8")]),
                              np.concatenate([owner, _cells(answers["ids"], "<i8")]))
        gone = start[least[np.searchsorted(known, whole)] < owner] if len(whole) else start
        cover = np.zeros(len(starts) + 1, np.int64)
        cover[gone] += 1
        cover[gone + window] -= 1
        keep = np.cumsum(cover[:-1]) == 0
        left = np.append(0, np.cumsum(keep))[first]
        n_words = np.diff(first)
        text = _laid_out(data, at, starts, keep) if layout else _kept(data, starts, sizes, first, keep)
        return pa.Table.from_arrays([table["id"], text, pa.array(n_words),
                                     pa.array(n_words - np.diff(left)), table["rest"]], schema=result)

    kinds = dealt.select("id", "text", F.lit(0).cast("bigint").alias("n_words"), F.lit(0).cast("bigint").alias("n_removed"), "rest").schema
    result = to_arrow_schema(kinds)
    by_block = dealt.groupBy("block")
    met = by_block.applyInArrow(keys, SENT_DDL).groupBy("bucket").applyInArrow(lambda t: _meet(t, False), ANSWER_DDL)
    sent = by_block.cogroup(met.groupBy("block")).applyInArrow(shared_windows, SENT_DDL)
    told = sent.groupBy("bucket").applyInArrow(lambda t: _meet(t, True), ANSWER_DDL)
    out = by_block.cogroup(told.groupBy("block")).applyInArrow(cleaned, kinds)
    columns = {id_col: F.col("id").cast(docs.schema[id_col].dataType), text_col: F.col("text")} | {c: F.col(f"rest.c{i}") for i, c in enumerate(rest)}
    counts = ["n_words", "n_removed"]
    return out.select(*(columns[c].alias(c) for c in docs.columns if c not in counts), *counts)


def _among(values: np.ndarray, known: np.ndarray) -> np.ndarray:
    """Which values are in the sorted array ``known``."""
    if not len(known):
        return np.zeros(len(values), bool)
    return known[np.minimum(np.searchsorted(known, values), len(known) - 1)] == values
