"""Lexicon polarity as Column expressions.

Scoring rule:

- tokens are the maximal runs of ``[a-z0-9]`` in the lower-cased clean text;
- a token found in the lexicon is a hit and adds ``2 * score``, or
  ``-1 * score`` when the token just before it is a negator;
- ``polarity = sum / (2000 * hits)``, in [-1, 1]; 0.0 without hits;
- the label is the sign of the polarity.

The hit sum is an integer, so a neutral label means exactly zero.
All of it runs as JVM higher-order functions over the token array, with the
lexicon held as a map literal; no Python runs per row.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tagpulse.functions.text import clean_text

# Words that flip the next hit: no, not, never.
NEGATORS = ("no", "not", "never")
# Lexicon words in one map literal.
WORDS_PER_MAP = 200


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def tokens(clean: Column | str) -> Column:
    """Tokens of cleaned text: its lower-cased, space-separated words, as an array.

    Cleaned text holds only ASCII letters, digits and single spaces, so its
    maximal ``[a-z0-9]`` runs are exactly the pieces between spaces; a plain
    split avoids a second regular-expression pass. Null gives an empty array.
    """
    pieces = F.split(F.lower(_col(clean)), " ", -1)
    return F.coalesce(F.filter(pieces, lambda p: p != ""), F.array().cast("array<string>"))


def lexicon_maps(pairs: Iterable[tuple[str, int]]) -> Column:
    """Array of map literals word -> score; the CRC-32 of a word picks its map.

    A lookup in a map literal reads one entry after another, so a large
    lexicon is spread over many small maps.
    """
    pairs = list(pairs)
    count = len(pairs) // WORDS_PER_MAP + 1
    maps: list[list[tuple[str, int]]] = [[] for _ in range(count)]
    for word, score in pairs:
        maps[zlib.crc32(word.encode()) % count].append((word, int(score)))
    return F.array(*(F.map_from_arrays(
        F.array(*(F.lit(w) for w, _ in part)).cast("array<string>"),
        F.array(*(F.lit(s) for _, s in part)).cast("array<int>")) for part in maps))


def token_scores(toks: Column, lex: Column) -> Column:
    """Per token: its lexicon score, or null when it is not a hit (one lookup per token)."""
    return F.transform(toks, lambda t: F.element_at(F.get(lex, (F.crc32(t) % F.size(lex)).cast("int")), t).cast("long"))


def token_negated(toks: Column, scores: Column) -> Column:
    """Per token: whether it is a hit directly after a negator."""
    negators = F.array(*[F.lit(n) for n in NEGATORS])
    return F.transform(scores, lambda s, i: s.isNotNull() & F.coalesce(
        F.array_contains(negators, F.get(toks, i - 1)), F.lit(False)))


def with_score_parts(df: DataFrame, text_col: str, lex: Column) -> DataFrame:
    """Add hit_sum (bigint), hits and negated_hits (int) for raw text in ``text_col``.

    Each intermediate array is its own column so that the optimizer keeps it
    computed once instead of inlining it into every use.
    """
    df = df.withColumn("_toks", tokens(clean_text(F.col(text_col))))
    df = df.withColumn("_scores", token_scores(F.col("_toks"), lex))
    df = df.withColumn("_negated", token_negated(F.col("_toks"), F.col("_scores")))
    values = F.zip_with("_scores", "_negated",
                        lambda s, n: F.when(s.isNull(), F.lit(0).cast("long"))
                        .when(n, -s).otherwise(2 * s))
    return (df.withColumn("hit_sum", F.aggregate(values, F.lit(0).cast("long"), lambda a, v: a + v))
            .withColumn("hits", F.size(F.filter("_scores", lambda s: s.isNotNull())))
            .withColumn("negated_hits", F.size(F.filter("_negated", lambda n: n)))
            .drop("_toks", "_scores", "_negated"))


def polarity(hit_sum: Column | str, hits: Column | str) -> Column:
    """sum / (2000 * hits), or 0.0 when there is no hit."""
    h = _col(hits)
    return F.when(h > 0, _col(hit_sum).cast("double") / (F.lit(2000.0) * h)).otherwise(F.lit(0.0))


def sentiment_label(polarity_col: Column | str) -> Column:
    """1 above zero, 0 at exactly zero, -1 below."""
    return F.signum(_col(polarity_col)).cast("int")
