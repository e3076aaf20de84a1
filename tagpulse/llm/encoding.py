"""Token ids of text columns, as the tokenizers library gives them.

Texts repeat their words far more than they invent new ones. Each text is
cut where the tokenizers' split patterns always cut it, the library encodes
every distinct chunk once per worker, and the ids of whole texts are put
together from a table of fixed size.
"""

from __future__ import annotations

import os

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer

from tagpulse.llm.wordscan import IS_SPACE, eights, pieces, ragged, span_hashes, utf8

#: Chunks kept at hand are two to this power, each with at most so many ids.
SLOTS, WIDTH = 22, 8

#: Bytes of ASCII letters, of printable ASCII, and of ASCII signs that never continue a word.
LETTER, PRINTED, SIGN = (np.zeros(256, bool) for _ in range(3))
LETTER[[*range(65, 91), *range(97, 123)]] = True
PRINTED[33:127] = True
SIGN[33:127] = ~LETTER[33:127]
SIGN[[39, *range(48, 58)]] = False


def chunk_starts(data: np.ndarray, size: int) -> np.ndarray:
    """Where both a white space or sign begins and the character before it surely ends a token.

    That holds for white space after printable ASCII or a letter of two
    bytes, and for an ASCII sign after an ASCII letter. Other places are
    left alone, which only makes chunks longer.
    """
    now, before = data[1:size], data[: size - 1]
    two_bytes = np.zeros(size - 1, bool)
    two_bytes[1:] = (before[1:] >= 0x80) & (data[: size - 2] >= 0xC3) & (data[: size - 2] < 0xE0)
    out = np.zeros(size, bool)
    out[1:] = IS_SPACE[now] & (PRINTED[before] | two_bytes) | SIGN[now] & LETTER[before]
    return out


class Encoder:
    """A tokenizer file, with the ids of chunks met lately."""

    def __init__(self, tokenizer_file: str):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"  # Spark's tasks already use every core
        self.tokenizer = Tokenizer.from_file(tokenizer_file)
        self.tokenizer.no_truncation()
        self.tokenizer.no_padding()
        self.special = [token.content for token in self.tokenizer.get_added_tokens_decoder().values()]
        self.keys = np.zeros(1 << SLOTS, np.uint64)
        self.counts = np.zeros(1 << SLOTS, np.uint8)
        kind = np.uint16 if self.tokenizer.get_vocab_size() <= 1 << 16 else np.uint32
        self.ids = np.zeros((1 << SLOTS, WIDTH), kind)

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """The ids of all texts one after another, and where each text's ids start and end."""
        data, at = utf8(texts)
        size, full = int(at[-1]), np.flatnonzero(np.diff(at))
        if not len(full):
            return np.zeros(0, np.uint32), np.zeros(len(at), np.int64)
        is_start = chunk_starts(data, size)
        for token in self.special:  # a text that spells out a special token stays in one piece
            for row in np.flatnonzero(pc.fill_null(pc.match_substring(texts, token), False).to_numpy(zero_copy_only=False)).tolist():
                is_start[at[row]: at[row + 1]] = False
        is_start[at[full]] = True
        starts = np.flatnonzero(is_start)
        sizes = np.diff(np.append(starts, size))
        hashes = span_hashes(eights(data), starts, sizes)
        slots = (hashes >> np.uint64(64 - SLOTS)).astype(np.int64)

        new = np.flatnonzero(self.keys[slots] != hashes)
        counts = self.counts[slots].astype(np.int64)
        fresh = np.zeros(0, np.uint32)
        source = slots * WIDTH
        if len(new):
            _, one, place = np.unique(hashes[new], return_index=True, return_inverse=True)
            one = new[one]
            view = memoryview(data)
            found = self.tokenizer.encode_batch_fast(
                [str(view[a: a + n], "utf-8") for a, n in zip(starts[one].tolist(), sizes[one].tolist())], add_special_tokens=False)
            lists = [x.ids for x in found]
            lengths = np.fromiter(map(len, lists), np.int64, len(lists))
            fresh = np.fromiter((i for ids in lists for i in ids), np.uint32, int(lengths.sum()))
            begins = np.cumsum(lengths) - lengths
            counts[new], source[new] = lengths[place], begins[place]
        out_ends = np.cumsum(counts)
        out = np.take(self.ids.reshape(-1), ragged(source, counts), mode="clip").astype(np.uint32)
        if len(new):
            out[ragged((out_ends - counts)[new], counts[new])] = fresh[ragged(begins[place], counts[new])]
            # Only now may the table change: the ids above were read from it.
            _, last = np.unique(slots[one][::-1], return_index=True)
            keep = len(one) - 1 - last
            keep = keep[lengths[keep] <= WIDTH]
            to, n = slots[one[keep]], lengths[keep]
            self.keys[to], self.counts[to] = hashes[one[keep]], n
            self.ids.reshape(-1)[ragged(to * WIDTH, n)] = fresh[ragged(begins[keep], n)]
        first = np.searchsorted(starts, at)
        return out, np.append(0, out_ends)[first]


_encoders: dict[str, Encoder] = {}


def encoder(tokenizer_file: str) -> Encoder:
    """The encoder of a file, loaded once in each worker process."""
    if tokenizer_file not in _encoders:
        _encoders[tokenizer_file] = Encoder(tokenizer_file)
    return _encoders[tokenizer_file]


def encode(texts: pa.Array, tokenizer_file: str, end_id: int) -> pa.Array:
    """A list of ids for each text, with ``end_id`` after them; a null text is empty."""
    parts = []
    for a, b in pieces(texts):
        ids, at = encoder(tokenizer_file).encode(texts[a:b])
        with_end = np.full(len(ids) + b - a, end_id, np.int32)
        gaps = np.ones(len(with_end), bool)
        gaps[at[1:] + np.arange(b - a)] = False
        with_end[gaps] = ids
        parts.append(pa.ListArray.from_arrays(pa.array((at + np.arange(b - a + 1)).astype(np.int32)), pa.array(with_end)))
    return pa.concat_arrays(parts) if parts else pa.array([], pa.list_(pa.int32()))
