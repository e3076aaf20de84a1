"""Document fingerprints that survive edits, from content-defined chunks.

A rolling gear hash of the last 32 bytes decides where a text is cut, so an
insertion moves only the cuts next to it. Cutting is normalised: before the
usual chunk length a cut needs more hash bits to be zero than after it,
which keeps lengths close together. The fingerprint of a text is the set of
its chunks' digests, each with its length; the shared length between two
sets says how much of one text is contained in the other.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column
from pyspark.sql import functions as F

from tagpulse.llm.wordscan import eights, pieces, scramble, span_hashes, utf8

LEAST, USUAL, MOST = 32, 64, 256
#: Hash bits that must be zero at a cut before and after the usual length.
STRICT, LOOSE = np.uint32(0xFE000000), np.uint32(0xF8000000)
#: One pseudo-random number for each byte value.
GEAR = (scramble(np.arange(1, 257, dtype=np.uint64) * np.uint64(0x9E3779B97F4A7C15)) >> np.uint64(32)).astype(np.uint32)

CHUNKS = "struct<digest: binary, chunks: array<bigint>, lengths: array<int>>"


def gear_hashes(data: np.ndarray) -> np.ndarray:
    """The gear hash at each byte, which depends on that byte and the 31 before it."""
    out = GEAR[data]
    for by in (1, 2, 4, 8, 16):
        out[by:] += out[:-by] << np.uint32(by)
    return out


def cuts(data: np.ndarray, at: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Start of each chunk in order, and the number of chunks of each text.

    All texts advance together, one chunk a step. No cut lies within the
    first ``LEAST`` bytes of a chunk, so a hash never looks into the text before.
    """
    hashes = gear_hashes(data[: at[-1]])
    loose = np.append(np.flatnonzero((hashes & LOOSE) == 0) + 1, np.iinfo(np.int64).max)
    strict = np.append(np.flatnonzero((hashes & STRICT) == 0) + 1, np.iinfo(np.int64).max)
    who = np.flatnonzero(np.diff(at))
    here, end = at[who], at[who + 1]
    starts, owners = [], []
    while len(who):
        starts.append(here)
        owners.append(who)
        early = strict[np.searchsorted(strict, here + LEAST)]
        late = loose[np.searchsorted(loose, here + USUAL)]
        here = np.minimum(np.where(early < here + USUAL, early, np.minimum(late, here + MOST)), end)
        going = here < end
        who, here, end = who[going], here[going], end[going]
    starts = np.sort(np.concatenate(starts)) if starts else np.zeros(0, np.int64)
    return starts, np.bincount(np.concatenate(owners), minlength=len(at) - 1) if owners else np.zeros(len(at) - 1, np.int64)


def chunk_sets(texts: pa.Array) -> pa.Array:
    """The fingerprint of each text; an empty or null text has no chunks."""
    data, at = utf8(texts)
    starts, counts = cuts(data, at)
    lengths = np.diff(np.append(starts, at[-1]))
    digests = span_hashes(eights(data), starts, lengths)
    ends = np.append(0, np.cumsum(counts)).astype(np.int32)
    view, edges = memoryview(digests).cast("B"), (ends * 8).tolist()
    digest = pa.array([xxhash.xxh128_digest(view[a:b]) for a, b in zip(edges, edges[1:])], pa.binary())
    offsets = pa.array(ends, pa.int32())
    return pa.StructArray.from_arrays([
        digest, pa.ListArray.from_arrays(offsets, pa.array(digests.view(np.int64))),
        pa.ListArray.from_arrays(offsets, pa.array(lengths.astype(np.int32)))], ["digest", "chunks", "lengths"])


def fingerprint(text: str) -> Column:
    """Column of fingerprints of column ``text``; equal texts have equal ones.

    ``digest`` names the whole fingerprint in 16 bytes; ``chunks`` and
    ``lengths`` hold the digest and byte length of each chunk in text order.
    """

    @F.arrow_udf(CHUNKS)
    def chunked(texts: pa.Array) -> pa.Array:
        return pa.concat_arrays([chunk_sets(texts[a:b]) for a, b in pieces(texts)] or [chunk_sets(texts)])

    return chunked(text)


def shares(ours: pa.Array, theirs: pa.Array) -> pa.Array:
    """How much of the shorter text's chunks, by length, the other one holds too, from 0 to 1.

    Two empty texts are alike (1); an empty and any other text are not (0).
    A chunk that occurs several times counts once.
    """
    sides = []
    for side in (ours, theirs):
        chunks, sizes = side.field("chunks"), side.field("lengths")
        sides.append((chunks.offsets.to_numpy(), chunks.values.to_numpy(), sizes.values.to_numpy()))
    out = np.zeros(len(ours))
    (at, a, n), (to, b, m) = sides
    for row in range(len(ours)):
        mine, first = np.unique(a[at[row]: at[row + 1]], return_index=True)
        other, theirs_first = np.unique(b[to[row]: to[row + 1]], return_index=True)
        lengths = n[at[row]: at[row + 1]][first]
        least = min(lengths.sum(), m[to[row]: to[row + 1]][theirs_first].sum())
        if least:
            out[row] = min(1.0, lengths[np.isin(mine, other, assume_unique=True)].sum() / least)
        else:
            out[row] = float(len(mine) == len(other))
    return pa.array(out)


def containment(ours: str, theirs: str) -> Column:
    """Column of the :func:`shares` of two fingerprint columns."""
    return F.arrow_udf(shares, "double")(ours, theirs)
