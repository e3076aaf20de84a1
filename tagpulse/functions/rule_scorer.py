"""The lexicon scoring rule as plain Python, for one text at a time.

Used as a caller-supplied scorer (see ``score_with``) and to check the
Spark expressions against an independent statement of the same rule.
"""

from __future__ import annotations

import re
from collections.abc import Callable, Iterable

from tagpulse.functions.sentiment import NEGATORS
from tagpulse.functions.text import CLEAN_PATTERN

_CLEAN = re.compile(CLEAN_PATTERN)


def clean(text: str | None) -> str | None:
    if text is None:
        return None
    return re.sub(" +", " ", _CLEAN.sub(" ", text)).strip(" ")


def hit_sum_and_hits(text: str | None, lexicon: dict[str, int]) -> tuple[int, int]:
    c = clean(text) or ""
    toks = re.findall("[a-z0-9]+", c.lower())
    total = hits = 0
    for i, t in enumerate(toks):
        if t in lexicon:
            hits += 1
            total += -lexicon[t] if i > 0 and toks[i - 1] in NEGATORS else 2 * lexicon[t]
    return total, hits


def lexicon_scorer(pairs: Iterable[tuple[str, int]]) -> Callable[[str], float]:
    """A ``text -> polarity`` function implementing the lexicon rule."""
    lexicon = dict(pairs)

    def score(text: str) -> float:
        total, hits = hit_sum_and_hits(text, lexicon)
        return total / (2000.0 * hits) if hits else 0.0

    return score
