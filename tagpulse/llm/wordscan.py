"""Array-at-a-time scanning of text columns inside Arrow batches.

The operators of this package look at every word of very large corpora. They
do so over the UTF-8 bytes of whole Arrow batches with numpy, never one word
at a time in Python.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

U64 = np.uint64
PIECE_BYTES = 1 << 20

#: Bytes that separate words: space, tab, LF, VT, FF and CR.
IS_SPACE = np.zeros(256, bool)
IS_SPACE[[32, 9, 10, 11, 12, 13]] = True

#: A-Z to a-z, every other byte as it is.
LOWER = np.arange(256, dtype=np.uint8)
LOWER[65:91] += 32

# The five multipliers of the XXH64 definition.
P1, P2, P3, P4, P5 = (U64(x) for x in (
    11400714785074694791, 14029467366897019727, 1609587929392839161,
    9650029242287828579, 2870177450012600261))


def utf8(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The bytes of a string column and where each text starts and ends in them.

    A null text counts as empty. Eight zero bytes follow the last text.
    """
    if isinstance(texts, pa.ChunkedArray):
        texts = texts.combine_chunks()
    texts = pc.fill_null(texts.cast(pa.large_string()), "")
    _, ends, data = texts.buffers()
    at = np.frombuffer(ends, np.int64)[texts.offset: texts.offset + len(texts) + 1] if len(texts) else np.zeros(1, np.int64)
    size = int(at[-1] - at[0])
    out = np.zeros(size + 8, np.uint8)
    if size:
        out[:size] = np.frombuffer(data, np.uint8)[at[0]: at[-1]]
    return out, at - at[0]


def pieces(texts: pa.Array, most: int = PIECE_BYTES) -> Iterator[tuple[int, int]]:
    """Row ranges whose texts hold about ``most`` bytes; a longer text has a range of its own."""
    sizes = pc.fill_null(pc.binary_length(texts), 0).to_numpy(zero_copy_only=False)
    total, begin = 0, 0
    for row, size in enumerate(sizes.tolist()):
        if total and total + size > most:
            yield begin, row
            total, begin = 0, row
        total += size
    if len(texts):
        yield begin, len(texts)


def close(texts: pa.Array) -> pa.Array:
    """Each text with a line feed after it, so that words never run on into the next text."""
    nothing, end = (pa.scalar(x, pa.large_string()) for x in ("", "\n"))
    return pc.binary_join_element_wise(pc.fill_null(texts.cast(pa.large_string()), nothing), nothing, end)


def words(data: np.ndarray, at: np.ndarray, gap: np.ndarray = IS_SPACE) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Start and length of each word of closed texts, and the number of the first word of each text (one more at the end).

    ``gap`` marks the bytes between words; the line feed is one of them.
    """
    solid = np.zeros(int(at[-1]) + 1, np.int8)
    solid[1:] = ~gap[data[: at[-1]]]
    turns = np.flatnonzero(np.diff(solid))
    starts, ends = turns[::2], turns[1::2]
    return starts, ends - starts, np.searchsorted(starts, at)


def eights(data: np.ndarray) -> np.ndarray:
    """The eight bytes from every position on, as one little-endian number."""
    two = data[:-1].astype(np.uint64)
    two |= data[1:].astype(np.uint64) << U64(8)
    four = two[:-2] | two[2:] << U64(16)
    return four[:-4] | four[4:] << U64(32)


def scramble(x: np.ndarray) -> np.ndarray:
    """Spread every bit of each number over the whole number, one to one."""
    x = (x ^ x >> U64(30)) * U64(0xBF58476D1CE4E5B9)
    x = (x ^ x >> U64(27)) * U64(0x94D049BB133111EB)
    return x ^ x >> U64(31)


def span_hashes(lanes: np.ndarray, starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """A 64-bit hash of the bytes of each span, equal wherever the bytes are equal."""
    out = scramble(sizes.astype(np.uint64) + P5)
    begin, left, who = starts, sizes, None
    while len(begin):
        keep = np.minimum(left, 8)
        lane = lanes[begin] & (U64(0xFFFFFFFFFFFFFFFF) >> ((8 - keep).astype(np.uint64) << U64(3)))
        if who is None:
            out = scramble(out * P1 ^ lane)
            who = np.flatnonzero(left > 8)
            begin, left = begin[who] + 8, left[who] - 8
        else:
            out[who] = scramble(out[who] * P1 ^ lane)
            more = left > 8
            who, begin, left = who[more], begin[more] + 8, left[more] - 8
    return out


def ragged(starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """The positions in all spans, one span after another."""
    ends = np.cumsum(sizes)
    return np.arange(int(ends[-1]) if len(ends) else 0) + np.repeat(starts - (ends - sizes), sizes)


def _turn(x: np.ndarray, by: int) -> np.ndarray:
    return x << U64(by) | x >> U64(64 - by)


def xxh64(data: np.ndarray, lanes: np.ndarray, starts: np.ndarray, sizes: np.ndarray, seed: int = 42) -> np.ndarray:
    """XXH64 of each span of ``data``, by the public definition of that hash."""
    out = sizes.astype(np.uint64) + U64(seed) + P5
    long = np.flatnonzero(sizes >= 32)
    for step in range(3):
        who = np.flatnonzero((sizes >= 8 * (step + 1)) & (sizes < 32))
        if len(who):
            lane = _turn(lanes[starts[who] + 8 * step] * P2, 31) * P1
            out[who] = _turn(out[who] ^ lane, 27) * P1 + P4
    begin, left = starts + (sizes & ~7), sizes & 7
    who = np.flatnonzero((left >= 4) & (sizes < 32))
    lane = (lanes[begin[who]] & U64(0xFFFFFFFF)) * P1
    out[who] = _turn(out[who] ^ lane, 23) * P2 + P3
    begin, left = begin + (left & 4), left & 3
    for step in range(3):
        who = np.flatnonzero((left > step) & (sizes < 32))
        out[who] = _turn(out[who] ^ data[begin[who] + step].astype(np.uint64) * P5, 11) * P1
    out = (out ^ out >> U64(33)) * P2
    out = (out ^ out >> U64(29)) * P3
    out ^= out >> U64(32)
    if len(long):
        view = memoryview(data)
        out[long] = [xxhash.xxh64_intdigest(view[a: a + n], seed) for a, n in zip(starts[long].tolist(), sizes[long].tolist())]
    return out
