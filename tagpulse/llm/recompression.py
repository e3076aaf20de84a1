"""Consistent names for stretches of words, by recompression.

In each round, runs of one symbol and then pairs of symbols get a new name
that is a hash of what they consist of. Every symbol is either a left or a
right half, again by its hash, and a left one joins a right one that follows
it. All this depends on nothing but the words around a place, so equal
passages of different texts get equal names inside without any exchange
between the tasks that read them.

A window of words is known by one symbol: among those of the highest round
that its own words decide, the one with the smallest name. Its key is a hash
of the words that decide it. Two equal windows therefore have equal keys,
and neighbouring windows mostly share theirs, so there are far fewer keys
than windows.
"""

from __future__ import annotations

import numpy as np

from tagpulse.llm.wordscan import P1, U64, scramble

NONE = U64(0xFFFFFFFFFFFFFFFF)
#: An odd number and its inverse modulo 2**64, for hashes of spans from running sums.
STEP = 0x9E3779B97F4A7C15
BACK = pow(STEP, -1, 1 << 64)


class Symbols:
    """Names of stretches of words: where each starts and ends, and which words (``low`` to ``high``) decide that."""

    def __init__(self, name, start, end, low, high, text):
        self.name, self.start, self.end, self.low, self.high, self.text = name, start, end, low, high, text

    def _around(self) -> tuple[np.ndarray, np.ndarray]:
        """The deciding words when both neighbours count as well; beyond a text's ends no window reaches."""
        same = self.text[1:] == self.text[:-1]
        low, high = self.start - 1, self.end + 1
        low[1:] = np.where(same, self.low[:-1], low[1:])
        high[:-1] = np.where(same, self.high[1:], high[:-1])
        return np.minimum(low, self.low), np.maximum(high, self.high)

    def join_runs(self) -> Symbols:
        """Give each longest run of one symbol a name of its own."""
        low, high = self._around()
        new = np.ones(len(self.name), bool)
        new[1:] = (self.name[1:] != self.name[:-1]) | (self.text[1:] != self.text[:-1])
        first = np.flatnonzero(new)
        size = np.diff(np.append(first, len(new)))
        last = first + size - 1
        name = np.where(size == 1, self.name[first], scramble(self.name[first] * P1 ^ size.astype(np.uint64)))
        return Symbols(name, self.start[first], self.end[last], low[first], high[last], self.text[first])

    def join_pairs(self, turn: int) -> Symbols:
        """Join each left half with the right half after it."""
        low, high = self._around()
        right = scramble(self.name ^ U64(turn)) >> U64(63) == 1
        pair = np.zeros(len(right), bool)
        pair[:-1] = ~right[:-1] & right[1:] & (self.text[1:] == self.text[:-1])
        second = np.zeros(len(right), bool)
        second[1:] = pair[:-1]
        first = np.flatnonzero(~second)
        paired = pair[first]
        last = first + paired
        name = self.name[first]
        name[paired] = scramble(name[paired] * P1 ^ self.name[last[paired]])
        # A pair is decided by its halves alone; a left half left over also by what follows, a right one by what precedes.
        below = np.where(paired | ~right[first], self.low[first], low[first])
        above = np.where(paired | right[first], self.high[last], high[last])
        return Symbols(name, self.start[first], self.end[last], below, above, self.text[first])


def span_names(word: np.ndarray, low: np.ndarray, high: np.ndarray) -> np.ndarray:
    """A hash of the words from each ``low`` up to each ``high``, by running sums."""
    n = len(word)
    with np.errstate(over="ignore"):
        up, down = np.full(n + 1, STEP, np.uint64), np.full(n + 1, BACK, np.uint64)
        up[0] = down[0] = 1
        up, down = np.cumprod(up), np.cumprod(down)
        sums = np.append(U64(0), np.cumsum(word * up[:n], dtype=np.uint64))
        return scramble((sums[high] - sums[low]) * down[low] ^ (high - low).astype(np.uint64))


def rounds_for(size: int) -> int:
    """Rounds after which most windows of ``size`` words still decide some symbol: each about doubles what one depends on."""
    return max(1, (size // 6).bit_length() - 1)


def window_keys(word: np.ndarray, first: np.ndarray, size: int, keys: bool = True) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """For every window of ``size`` words within a text: its first word, the hash of its words, and its key (without ``keys``: that hash)."""
    n = len(word)
    text = np.repeat(np.arange(len(first) - 1), np.diff(first))
    start = np.flatnonzero(text[size - 1:] == text[: max(n - size + 1, 0)]) if n >= size else np.zeros(0, np.int64)
    whole = span_names(word, start, start + size)
    if not keys or not len(start):
        return start, whole, whole
    at = np.arange(n)
    symbols, levels = Symbols(word, at, at + 1, at, at + 1, text), []
    for turn in range(rounds_for(size)):
        symbols = symbols.join_runs().join_pairs(turn)
        levels.append(symbols)
    key, open_ = whole.copy(), np.ones(len(start), bool)
    for symbols in reversed(levels):
        near = np.flatnonzero(symbols.high - symbols.low <= size)
        name, low, high, own = np.full(n + size, NONE), np.zeros(n + size, np.int64), np.zeros(n + size, np.int64), np.zeros(n + size, np.uint64)
        place = symbols.start[near]
        name[place], low[place], high[place] = symbols.name[near], symbols.low[near], symbols.high[near]
        own[place] = span_names(word, np.maximum(symbols.low[near], 0), np.minimum(symbols.high[near], n))
        left = start[open_]
        best, found = np.full(len(left), NONE), np.zeros(len(left), np.uint64)
        for offset in range(size):
            i = left + offset
            better = (name[i] < best) & (low[i] >= left) & (high[i] <= left + size)
            best[better], found[better] = name[i[better]], own[i[better]]
        settled = best != NONE
        who = np.flatnonzero(open_)[settled]
        key[who], open_[who] = found[settled], False
    return start, whole, key
