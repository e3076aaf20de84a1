"""Scoring posts against a lexicon, and label histograms.

Two physical strategies compute the same scores:

- ``map``: the lexicon, checked to be small, becomes a map literal and each
  row is scored inside one projection (no shuffle, no Python).
- ``join``: for a lexicon too large to inline, tokens are exploded with their
  predecessor, joined to the lexicon, and the hits regrouped by row key.

``score_texts`` picks ``map`` when the lexicon has at most
``MAP_LEXICON_LIMIT`` words.
"""


from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tagpulse.functions.sentiment import (
    NEGATORS,
    lexicon_maps,
    polarity,
    sentiment_label,
    tokens,
    with_score_parts,
)
from tagpulse.functions.text import clean_text
from tagpulse.operators.joins import broadcast_if_small, collect_if_small

# Lexicons up to this many words are inlined as a map literal.
MAP_LEXICON_LIMIT = 5_000


def normalized_lexicon(lexicon: DataFrame) -> DataFrame:
    """``word`` in lower case and ``score``; of words that differ only in case the first spelling counts."""
    return lexicon.filter(F.col("word").isNotNull() & F.col("score").isNotNull()) \
        .groupBy(F.lower("word").alias("_lower")).agg(F.min_by("score", "word").alias("score")) \
        .select(F.col("_lower").alias("word"), "score")


def lexicon_pairs(lexicon: DataFrame, limit: int = MAP_LEXICON_LIMIT) -> list[tuple[str, int]] | None:
    """(word, score) pairs when the lexicon has at most ``limit`` words, else None."""
    rows = collect_if_small(normalized_lexicon(lexicon), limit)
    return None if rows is None else [(r["word"], int(r["score"])) for r in rows]


def _finish(df: DataFrame) -> DataFrame:
    return (df.withColumn("polarity", polarity("hit_sum", "hits"))
            .withColumn("label", sentiment_label("polarity")))


def score_texts_with_map(df: DataFrame, pairs: Sequence[tuple[str, int]], text_col: str = "text") -> DataFrame:
    """Add hit_sum, hits, negated_hits, polarity and label (lexicon inlined)."""
    return _finish(with_score_parts(df, text_col, lexicon_maps(pairs)))


def words_of_texts(df: DataFrame, keep: Sequence[str], text_col: str = "text") -> DataFrame:
    """One row per word of each text: ``keep``, token and whether it is ``negated`` by the word before it.

    Words are paired with their predecessors before they become rows, so a text is cleaned once and not once per word.
    """
    negators = F.array(*[F.lit(n) for n in NEGATORS])
    marked = F.transform("_toks", lambda token, i: F.struct(
        token.alias("token"), F.coalesce(F.array_contains(negators, F.get("_toks", i - 1)), F.lit(False)).alias("negated")))
    return df.select(*keep, tokens(clean_text(F.col(text_col))).alias("_toks")).select(*keep, F.inline(marked))


def score_texts_with_join(df: DataFrame, lexicon: DataFrame, key: Sequence[str],
                          text_col: str = "text") -> DataFrame:
    """The same columns as ``score_texts_with_map``, by joining tokens to the lexicon.

    ``key`` must identify rows of ``df``.
    """
    key = list(key)
    lex = normalized_lexicon(lexicon).select(F.col("word").alias("token"), F.col("score").cast("long").alias("score"))
    hits = words_of_texts(df, key, text_col).join(broadcast_if_small(lex), "token", "inner")
    per_row = hits.groupBy(*key).agg(
        F.sum(F.when(F.col("negated"), -F.col("score")).otherwise(2 * F.col("score"))).alias("hit_sum"),
        F.count(F.lit(1)).cast("int").alias("hits"),
        F.count_if(F.col("negated")).cast("int").alias("negated_hits"))
    joined = df.join(per_row, key, "left")
    return _finish(joined.withColumn("hit_sum", F.coalesce("hit_sum", F.lit(0).cast("long")))
                   .withColumn("hits", F.coalesce("hits", F.lit(0)))
                   .withColumn("negated_hits", F.coalesce("negated_hits", F.lit(0))))


def score_texts(df: DataFrame, lexicon: DataFrame, key: Sequence[str] = ("post_id",),
                text_col: str = "text") -> DataFrame:
    """Score ``text_col`` of every row, choosing the strategy by lexicon size."""
    pairs = lexicon_pairs(lexicon)
    if pairs is not None:
        return score_texts_with_map(df, pairs, text_col)
    return score_texts_with_join(df, lexicon, key, text_col)


def label_counts(df: DataFrame, group_cols: Sequence[str | Column], label_col: str = "label") -> DataFrame:
    """total and negative / neutral / positive counts per group."""
    lab = F.col(label_col)
    return df.groupBy(*group_cols).agg(
        F.count(F.lit(1)).alias("total"),
        F.count_if(lab == -1).alias("negative"),
        F.count_if(lab == 0).alias("neutral"),
        F.count_if(lab == 1).alias("positive"))


def with_shares(df: DataFrame, denominator: str = "total") -> DataFrame:
    """Add each class count divided by ``denominator`` (null when it is 0)."""
    d = F.col(denominator)
    return (df.withColumn("negative_share", F.try_divide(F.col("negative").cast("double"), d))
            .withColumn("neutral_share", F.try_divide(F.col("neutral").cast("double"), d))
            .withColumn("positive_share", F.try_divide(F.col("positive").cast("double"), d)))


def score_with(df: DataFrame, scorer, text_col: str = "text", out_col: str = "score") -> DataFrame:
    """Add ``out_col``: a caller-supplied ``str -> float`` scorer applied to ``text_col``.

    The scorer runs on executors inside a pandas UDF (Arrow batches), on
    tables and streams alike; null text is passed as None.
    """
    import pandas as pd

    @F.pandas_udf("double")
    def _score(texts: pd.Series) -> pd.Series:
        return texts.map(lambda t: None if t is None else float(scorer(t))).astype("float64")

    return df.withColumn(out_col, _score(F.col(text_col)))
