"""Token counts of whole texts by a finite-state transducer, without making the tokens.

The vocabulary of a byte-pair model of the sentencepiece library is compiled
into a deterministic transducer over characters: each transition says how
many tokens more (or, when a merge joins earlier ones, fewer) the text so
far has. States and transitions are compiled when a text first needs them
and kept by the worker process.

Texts are cut into chunks where a word starts. No token of such a model
reaches over the start of a word, so a chunk's state map sends every entry
state to the same exit state with the same count: chunks are read side by
side, one character of each at a step, and composing their maps is a sum.
The count of a chunk that was met before is taken from a table.
"""

from __future__ import annotations

from array import array

import numpy as np
import pyarrow as pa
import sentencepiece
from pyspark.sql import Column
from pyspark.sql import functions as F

from tagpulse.llm.wordscan import eights, pieces, ragged, span_hashes, utf8

SPACE = "▁"
#: Counts of words kept at hand: two to this power.
WORD_SLOTS = 20
#: Compiled transitions lie in a hash table of two to this power, and are dropped when it is three fifths full.
SLOTS = 21
#: A transition holds the next state shifted by this many bits, and the change of the count plus HALF.
SHIFT, HALF = 6, 32
#: Stands for the token before the first one, and before what follows an unknown character.
NONE = -1


class Transducer:
    """Counts the tokens that a byte-pair model with byte fallback gives a text."""

    def __init__(self, model: sentencepiece.SentencePieceProcessor):
        size = model.get_piece_size()
        plain = [i for i in range(size) if not (model.is_control(i) or model.is_unknown(i) or model.is_byte(i) or model.is_unused(i))]
        self.scores = {model.id_to_piece(i): model.get_score(i) for i in plain}
        if any(SPACE in piece.lstrip(SPACE) for piece in self.scores):
            raise ValueError("tokens of this model reach over the start of a word")
        self.texts = list({piece[:n]: None for piece in self.scores for n in range(len(piece) + 1)})
        self.ids = {text: i for i, text in enumerate(self.texts)}
        self.whole = [text in self.scores for text in self.texts]
        beginnings = {piece[:n] for piece in self.scores for n in range(1, len(piece))}
        self.goes_on = [text in beginnings for text in self.texts]
        chars = sorted({c for piece in self.scores for c in piece})
        # Classes 0-3: characters that are spelled in 1-4 bytes; then a class for each known character.
        self.class_of = np.zeros(0x110000, np.int64)
        self.class_of[0x80:], self.class_of[0x800:], self.class_of[0x10000:] = 1, 2, 3
        self.chars = [None] * 4
        for c in chars:
            if c in self.scores:
                self.class_of[ord(c)] = len(self.chars)
                self.chars.append(c)
        self.class_of[ord(" ")] = self.class_of[ord(SPACE)]
        self.space = int(self.class_of[ord(SPACE)])
        self.spines: dict[tuple[int, bool], list[tuple[str, float]]] = {}
        self.word_keys = np.zeros(1 << WORD_SLOTS, np.uint64)
        self.word_counts = np.zeros(1 << WORD_SLOTS, np.int32)
        self.forget()

    def forget(self) -> None:
        """Start with the one state that precedes every text."""
        self.compiled = 0
        self.keys = np.full(1 << SLOTS, NONE, np.int64)
        self.values = np.zeros(1 << SLOTS, np.int32)
        self.numbers: dict[bytes, int] = {}
        self.states: list[bytes] = []
        self.number([self.ids[""], NONE, 0])

    def number(self, state: list[int]) -> int:
        packed = array("i", state).tobytes()
        known = self.numbers.setdefault(packed, len(self.states))
        if known == len(self.states):
            self.states.append(packed)
        return known

    def spine(self, token: int, at_end: bool) -> list[tuple[str, float]]:
        """What stands at one edge of a token while it is merged: each part, and the score of the merge that takes it."""
        if (token, at_end) not in self.spines:
            parts, out = list(self.texts[token]), []
            while len(parts) > 1:
                score, at = max((self.scores.get(a + b, -np.inf), -i) for i, (a, b) in enumerate(zip(parts, parts[1:])))
                if score == -np.inf:
                    return self.spines.setdefault((token, at_end), [])
                if -at == (len(parts) - 2 if at_end else 0):
                    out.append((parts[-1 if at_end else 0], score))
                parts[-at: 2 - at] = ["".join(parts[-at: 2 - at])]
            self.spines[token, at_end] = [*out, (parts[0], -np.inf)]
        return self.spines[token, at_end]

    def fit(self, before: int, token: int) -> bool:
        """Whether ``token`` stays whole, and apart from the token ``before``, when both are merged side by side."""
        right = self.spine(token, False)
        if before == NONE or not right:
            return bool(right)
        left, i, j = self.spine(before, True), 0, 0
        while True:
            (a, ends), (b, begins) = left[i], right[j]
            joint = self.scores.get(a + b)
            # Of equal merges the leftmost comes first.
            if joint is not None and joint > ends and joint >= begins:
                return False
            if ends == begins == -np.inf:
                return True
            if ends >= begins:
                i += 1
            else:
                j += 1

    def follow(self, state: int, kind: int) -> int:
        """The transition for one more character.

        A state lists the beginnings of tokens that the text so far may end
        in: the characters read of each, the token before it, and the count
        up to there less the count now.
        """
        char = self.chars[kind]
        if char is None:
            return kind + 1 + HALF
        going, token, change = [], NONE, 0
        entries = iter(array("i", self.states[state]))
        for begun, before, count in zip(entries, entries, entries):
            text = self.ids.get(self.texts[begun] + char)
            if text is None:
                continue
            if self.goes_on[text]:
                going += text, before, count
            if token == NONE and self.whole[text] and self.fit(before, text):
                token, change = text, count + 1
        going[2::3] = [count - change for count in going[2::3]]
        return self.number([*going, self.ids[""], token, 0]) << SHIFT | change + HALF

    def find(self, keys: np.ndarray) -> np.ndarray:
        """The slot of each key, or the free one where it belongs."""
        slots = (keys.astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15) >> np.uint64(64 - SLOTS)).astype(np.int64)
        there = self.keys[slots]
        taken = np.flatnonzero((there != keys) & (there != NONE))
        while len(taken):
            slots[taken] = slots[taken] + 1 & (1 << SLOTS) - 1
            there = self.keys[slots[taken]]
            taken = taken[(there != keys[taken]) & (there != NONE)]
        return slots

    def step(self, states: np.ndarray, kinds: np.ndarray) -> np.ndarray:
        """The transition of each lane; those met for the first time are compiled."""
        keys = states << 16 | kinds
        slots = self.find(keys)
        new = np.flatnonzero(self.keys[slots] == NONE)
        if len(new):
            missing = np.unique(keys[new])
            values = np.array([self.follow(key >> 16, key & 65535) for key in missing.tolist()])
            self.compiled += len(missing)
            while len(missing):
                free = self.find(missing)
                self.keys[free] = missing
                placed = self.keys[free] == missing
                self.values[free[placed]] = values[placed]
                missing, values = missing[~placed], values[~placed]
            slots[new] = self.find(keys[new])
        return self.values[slots]

    def run(self, chars: np.ndarray, begin: np.ndarray, end: np.ndarray, state: np.ndarray) -> np.ndarray:
        """The tokens added by ``chars[begin:end]`` of every lane, read from its state on."""
        order = np.argsort(begin - end, kind="stable")
        lengths, here, now = (end - begin)[order], begin[order], state[order].astype(np.int64)
        counts = np.zeros(len(order), np.int64)
        active = np.searchsorted(-lengths, -np.arange(int(lengths[0]) if len(lengths) else 0), side="left")
        for step, n in enumerate(active.tolist()):
            went = self.step(now[:n], chars[here[:n] + step])
            now[:n] = went >> SHIFT
            counts[:n] += (went & 2 * HALF - 1) - HALF
        out = np.empty_like(counts)
        out[order] = counts
        return out

    def count_spans(self, data: np.ndarray, starts: np.ndarray, sizes: np.ndarray, states: np.ndarray) -> np.ndarray:
        """Tokens of spans of UTF-8 bytes, each read from its own state on."""
        data = data[ragged(starts, sizes)]
        points = np.frombuffer(data.tobytes().decode().encode("utf-32-le"), np.uint32)
        ends = np.append(0, np.cumsum((data & 0xC0) != 0x80))[np.append(0, np.cumsum(sizes))]
        return self.run(self.class_of[points], ends[:-1], ends[1:], states)

    def count(self, texts: pa.Array) -> np.ndarray:
        """The number of tokens of each text."""
        if self.compiled > 0.6 * (1 << SLOTS):
            self.forget()
        data, at = utf8(texts)
        size, full = int(at[-1]), np.flatnonzero(np.diff(at))
        if not len(full):
            return np.zeros(len(at) - 1, np.int64)
        # A chunk starts at each text and at a space after anything but a space (or the sign that stands for one).
        is_start = np.zeros(size, bool)
        is_start[1:] = (data[1:size] == 32) & (data[: size - 1] != 32) & (data[: size - 1] != SPACE.encode()[-1])
        is_start[at[full]] = True
        starts = np.flatnonzero(is_start)
        sizes = np.diff(np.append(starts, size))
        first = np.searchsorted(starts, at[full])

        hashes = span_hashes(eights(data), starts, sizes)
        slots = (hashes >> np.uint64(64 - WORD_SLOTS)).astype(np.int64)
        counts = self.word_counts[slots].astype(np.int64)
        # The library puts a space before each text, so its first chunk is read from the state after that.
        opening = self.follow(0, self.space)
        counts[first] = self.count_spans(data, starts[first], sizes[first], np.full(len(first), opening >> SHIFT)) \
            + (opening & 2 * HALF - 1) - HALF
        new = self.word_keys[slots] != hashes
        new[first] = False
        new = np.flatnonzero(new)
        if len(new):
            _, one, place = np.unique(hashes[new], return_index=True, return_inverse=True)
            one = new[one]
            counts[new] = self.count_spans(data, starts[one], sizes[one], np.zeros(len(one), np.int64))[place]
            self.word_keys[slots[new]], self.word_counts[slots[new]] = hashes[new], counts[new]
        out = np.zeros(len(at) - 1, np.int64)
        out[full] = np.add.reduceat(counts, first)
        return out


_compiled: dict[str, Transducer] = {}


def transducer(model_file: str) -> Transducer:
    """The transducer of a model file, compiled once in each worker process."""
    if model_file not in _compiled:
        _compiled[model_file] = Transducer(sentencepiece.SentencePieceProcessor(model_file=model_file))
    return _compiled[model_file]


def token_count(text: str, model_file: str) -> Column:
    """Column of the token counts of column ``text``; a null or empty text has none.

    ``model_file`` is a byte-pair model of the sentencepiece library that
    every worker can read at this path. The counts are those of the library,
    without begin and end tokens.
    """

    @F.arrow_udf("bigint")
    def counted(texts: pa.Array) -> pa.Array:
        counter = transducer(model_file)
        parts = [counter.count(texts[a:b]) for a, b in pieces(texts)]
        return pa.array(np.concatenate(parts) if parts else [], pa.int64())

    return counted(text)
