"""Training sequences of full length, packed with documents that belong together.

Documents are packed shard by shard. What they are about decides their shard:
the corpus is ordered by the rarest tokens that each document shares with
others, so documents that resemble each other come to lie together, wherever
they were stored. Each shard has an inverted index with BM25 weights over token ids. The
document at the start of a window is the seed: its most telling tokens look
up the unused documents that resemble it most, and these fill the window,
best first. The last one is cut where the window is full, and what is left
of it opens the next one, so windows hold no padding. What remains at the
end of a shard goes to shorter sequences whose lengths are powers of two.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from tagpulse.llm.encoding import encode
from tagpulse.session import new_work_dir

WINDOW = 4096
#: A shard is closed once it holds so many tokens.
SHARD_TOKENS = 4 << 20
#: Tokens of the seed that take part in the search for its neighbours.
QUERY_TERMS = 16
#: A document's place in the corpus follows from so many of its tokens, each with a rank below two to this power.
ROUTE_TERMS, RANK_BITS = 3, 21
#: Tokens of which distinct ones are counted at once.
COUNTED = 1 << 20
#: The usual constants of BM25.
K1, B = 1.2, 0.75

PIECES = "doc_id bigint, start bigint, length bigint, doc_tokens bigint, sequence_id bigint, offset bigint, ids binary"


def _packed(tokenizer_file: str, end_id: int, kind: str):
    """UDF: the ids of each text as little-endian numbers of type ``kind``."""
    width = np.dtype(kind).itemsize

    def ids(texts: pa.Array) -> pa.Array:
        lists = encode(texts, tokenizer_file, end_id)
        data, at = lists.values.to_numpy().astype(kind), lists.offsets.to_numpy()
        return pa.Array.from_buffers(pa.binary(), len(lists), [None, pa.py_buffer((at * width).astype(np.int32)), pa.py_buffer(data)])

    return F.arrow_udf(ids, "binary")


def document_frequencies(tokens: DataFrame, kind: str) -> DataFrame:
    """``token`` and ``n``: how many documents of the whole corpus have each token id."""

    def distinct(held: list[np.ndarray]) -> np.ndarray:
        owner = np.repeat(np.arange(len(held), dtype=np.int64), [len(ids) for ids in held])
        pairs = np.sort(owner << 32 | np.concatenate(held))
        return np.bincount(pairs[np.append(True, pairs[1:] != pairs[:-1])] & 0xFFFFFFFF)

    def counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total, held, size = np.zeros(0, np.int64), [], 0

        def add(more: np.ndarray) -> np.ndarray:
            out = np.zeros(max(len(total), len(more)), np.int64)
            out[: len(total)] += total
            out[: len(more)] += more
            return out

        for batch in batches:
            for ids in batch["ids"]:
                held.append(np.frombuffer(ids.as_buffer(), kind))
                size += len(held[-1])
                if size >= COUNTED:
                    total, held, size = add(distinct(held)), [], 0
        if held:
            total = add(distinct(held))
        found = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(found), pa.array(total[found])], ["token", "n"])

    return tokens.select("ids").mapInArrow(counted, "token bigint, n bigint").groupBy("token").agg(F.sum("n").alias("n"))


def rarity(often: np.ndarray) -> np.ndarray:
    """The rank of each token by how few documents share it, the rarest highest; 0 for tokens of one document or none."""
    shared = np.flatnonzero(often > 1)
    out = np.zeros(len(often), np.int64)
    out[shared[np.argsort(-often[shared], kind="stable")]] = np.arange(1, len(shared) + 1)
    return out


def routes(docs: list[np.ndarray], rank: np.ndarray) -> np.ndarray:
    """A number for each document, made of the ranks of its rarest shared tokens; no document is empty."""
    lengths = np.array([len(ids) for ids in docs])
    ranks, starts, out = rank[np.concatenate(docs)], np.cumsum(lengths) - lengths, np.zeros(len(docs), np.int64)
    for _ in range(ROUTE_TERMS):
        top = np.maximum.reduceat(ranks, starts)
        out = out << RANK_BITS | top
        ranks[ranks == np.repeat(top, lengths)] = 0
    return out


def in_order_of_content(tokens: DataFrame, rank, kind: str) -> DataFrame:
    """``tokens`` in range partitions of their :func:`routes`; many documents with one route are spread by row number."""

    @F.arrow_udf("bigint")
    def route(ids: pa.Array) -> pa.Array:
        docs, out, first, size = [np.frombuffer(x.as_buffer(), kind) for x in ids], [], 0, 0
        for last, doc in enumerate(docs, 1):
            size += len(doc)
            if size >= COUNTED or last == len(docs):
                out.append(routes(docs[first:last], rank.value))
                first, size = last, 0
        return pa.array(np.concatenate(out) if out else [], pa.int64())

    return tokens.withColumn("route", route("ids")).repartitionByRange("route", "row").sortWithinPartitions("route", "row")


class Shard:
    """The inverted index of some documents."""

    def __init__(self, docs: list[np.ndarray], weight: np.ndarray):
        lengths = np.array([len(ids) for ids in docs])
        owner = np.repeat(np.arange(len(docs), dtype=np.int64), lengths)
        pairs, often = np.unique(owner << 32 | np.concatenate(docs), return_counts=True)
        self.owner, self.token = pairs >> 32, pairs & 0xFFFFFFFF
        norm = K1 * (1 - B + B * lengths / lengths.mean())
        self.score = weight[self.token] * often * (K1 + 1) / (often + norm[self.owner])
        self.first = np.searchsorted(self.owner, np.arange(len(docs) + 1))
        small = self.token.astype(np.uint16) if len(weight) <= 1 << 16 else self.token  # sorted by counting
        self.by_token = np.argsort(small, kind="stable")
        self.tokens = small[self.by_token]

    def neighbours(self, seed: int, unused: np.ndarray) -> np.ndarray:
        """Unused documents that share telling tokens with ``seed``, the most alike first."""
        own = slice(self.first[seed], self.first[seed + 1])
        terms = self.token[own][np.argsort(-self.score[own], kind="stable")[:QUERY_TERMS]].astype(self.tokens.dtype)
        begin, end = np.searchsorted(self.tokens, terms), np.searchsorted(self.tokens, terms, side="right")
        found = np.concatenate([self.by_token[a:b] for a, b in zip(begin.tolist(), end.tolist())])
        scores = np.bincount(self.owner[found], self.score[found], minlength=len(unused)) * unused
        return np.argsort(-scores)[: np.count_nonzero(scores)]


def reading_order(docs: list[np.ndarray], weight: np.ndarray, window: int = WINDOW) -> list[int]:
    """All documents of a shard in the order in which they fill its windows."""
    shard, unused, order, filled, next_free = Shard(docs, weight), np.ones(len(docs), bool), [], 0, 0
    while len(order) < len(docs):
        if filled % window and order:
            seed = order[-1]  # what is left of it opens this window
        else:
            while not unused[next_free]:
                next_free += 1
            seed = next_free
            unused[seed] = False
            order.append(seed)
            filled += len(docs[seed])
        end = -(-filled // window) * window
        for other in shard.neighbours(seed, unused).tolist():
            if filled >= end:
                break
            unused[other] = False
            order.append(other)
            filled += len(docs[other])
        while filled < end and len(order) < len(docs):
            # No neighbour is left: go on with the next unused document.
            while not unused[next_free]:
                next_free += 1
            unused[next_free] = False
            order.append(next_free)
            filled += len(docs[next_free])
    return order


def sequence_ends(total: int, window: int = WINDOW) -> np.ndarray:
    """Where sequences end: full windows, then lengths that are powers of two."""
    full, rest = divmod(total, window)
    tail = [1 << bit for bit in reversed(range(rest.bit_length())) if rest >> bit & 1]
    return np.cumsum(np.array([window] * full + tail, np.int64))


def pack_shard(names: list, docs: list[np.ndarray], weight: np.ndarray, first_sequence: int, window: int) -> tuple[pa.RecordBatch, int]:
    """The pieces of a shard, and the number of its sequences."""
    order = np.array(reading_order(docs, weight, window))
    lengths = np.array([len(ids) for ids in docs])[order]
    doc_ends = np.cumsum(lengths)
    ends = sequence_ends(int(doc_ends[-1]), window)
    stops = np.union1d(doc_ends, ends)
    begins = np.append(0, stops[:-1])
    doc, sequence = np.searchsorted(doc_ends, begins, side="right"), np.searchsorted(ends, begins, side="right")
    data = np.concatenate([docs[i] for i in order.tolist()]).astype("<u4")
    arrays = [
        pa.array(names, pa.int64()).take(pa.array(order[doc])), pa.array(begins - (doc_ends - lengths)[doc]), pa.array(stops - begins),
        pa.array(lengths[doc]), pa.array(sequence + first_sequence), pa.array(begins - np.append(0, ends)[sequence]),
        pa.Array.from_buffers(pa.binary(), len(stops), [None, pa.py_buffer((np.append(0, stops) * 4).astype(np.int32)), pa.py_buffer(data)])]
    return pa.RecordBatch.from_arrays(arrays, [x.split()[0] for x in PIECES.split(", ")]), len(ends)


def pack(docs: DataFrame, tokenizer_file: str, end_id: int = 2, window: int = WINDOW,
         id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row per piece of a document in a sequence of at most ``window`` tokens.

    ``start`` and ``length`` say which of the document's ``doc_tokens`` ids
    the piece holds, ``offset`` where it stands in sequence ``sequence_id``,
    and ``ids`` are the ids as little-endian unsigned 32-bit numbers. Every
    id lies in one piece. A null text is an empty one and consists of the
    end token; repeated rows are packed like others.
    """
    spark = docs.sparkSession
    path = f"{new_work_dir(spark, 'tokens')}/ids"
    kind = "<u2" if max(Tokenizer.from_file(tokenizer_file).get_vocab_size(), end_id + 1) <= 1 << 16 else "<u4"
    # The row numbers are written down, so they stay the same when a task is repeated.
    docs.select(F.col(id_col).cast("bigint").alias("doc_id"), F.monotonically_increasing_id().alias("row"),
                _packed(tokenizer_file, end_id, kind)(text_col).alias("ids")).write.parquet(path)
    tokens = spark.read.parquet(path)
    # One row for each token of the vocabulary at most.
    frequencies = document_frequencies(tokens, kind).toPandas()
    often = np.zeros(int(frequencies["token"].max()) + 1 if len(frequencies) else 1, np.int64)
    often[frequencies["token"]] = frequencies["n"]
    # Every document has the end token, so the most frequent one counts them all.
    weight = np.log1p((often.max() - often + 0.5) / (often + 0.5)).astype(np.float32)
    shared, rank = spark.sparkContext.broadcast(weight), spark.sparkContext.broadcast(rarity(often))

    def packed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sequence, names, held, size = TaskContext.get().partitionId() << 40, [], [], 0
        for batch in batches:
            for name, ids in zip(batch["doc_id"].to_pylist(), batch["ids"]):
                names.append(name)
                held.append(np.frombuffer(ids.as_buffer(), kind).copy())
                size += len(held[-1])
                if size >= SHARD_TOKENS:
                    done, n = pack_shard(names, held, shared.value, sequence, window)
                    yield done
                    sequence, names, held, size = sequence + n, [], [], 0
        if held:
            yield pack_shard(names, held, shared.value, sequence, window)[0]

    return in_order_of_content(tokens, rank, kind).select("doc_id", "ids").mapInArrow(packed, PIECES)
