"""Exact nearest-rank percentiles per group, without gathering a group anywhere.

``percentile_disc`` keeps every distinct value of a group in one aggregation
buffer, so a large group (a busy day) would have to fit in one task. This
operator finds the k-th smallest value by radix refinement instead:

1. One pass gets each group's size and minimum; the wanted rank of each
   percentile is ``k = ceil(p * n)``.
2. Each round looks at ``BITS`` more bits of ``value - min``: rows whose
   higher bits equal the target's prefix are counted per next-bits bucket
   (a partially aggregated group-by), the running count over the buckets of
   one target (at most ``2**BITS`` rows) locates the bucket holding rank k,
   and the prefix and remaining rank are narrowed to it.
3. After ``ceil(bit_length(max span) / BITS)`` rounds the prefix is the value.

Every pass is a scan, a broadcast join with the small target table (one row
per group and percentile; its size is checked) and a group-by whose output
is bounded by ``targets * 2**BITS``. The target table is checkpointed each
round so lineage stays short.
"""

from __future__ import annotations

from collections.abc import Sequence
from fractions import Fraction

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tagpulse.operators.joins import broadcast_if_small
from tagpulse.session import checkpoint_root

BITS = 12


def _rank_expr(n_col: str, p: Fraction):
    # ceil(p * n) in exact integer arithmetic; at least 1.
    return F.greatest(F.lit(1).cast("long"),
                      ((F.col(n_col) * p.numerator + (p.denominator - 1)) / F.lit(p.denominator))
                      .cast("long"))


def _bit_length(col):
    # Number of bits needed for a non-negative long (0 for 0).
    return F.when(col <= 0, F.lit(0)).otherwise(F.floor(F.log2(col.cast("double"))).cast("int") + 1)


def exact_percentiles(df: DataFrame, group_cols: Sequence[str], value_col: str,
                      percentiles: dict[str, Fraction | float | str]) -> DataFrame:
    """One row per group: the group columns plus one column per percentile.

    ``percentiles`` maps output column name to p in (0, 1]; the value is the
    smallest v such that at least ``p`` of the group's values are <= v.
    Null values are ignored.
    """
    checkpoint_root(df.sparkSession)
    group_cols = list(group_cols)
    probs = {name: Fraction(str(p)) if not isinstance(p, Fraction) else p for name, p in percentiles.items()}
    # Every round re-reads the values; materialise them once (two narrow columns).
    values = (df.select(*group_cols, F.col(value_col).cast("long").alias("_v"))
              .filter(F.col("_v").isNotNull()).checkpoint(eager=True))

    stats = values.groupBy(*group_cols).agg(F.count(F.lit(1)).alias("_n"), F.min("_v").alias("_min"),
                                            F.max("_v").alias("_max"))
    stats = stats.checkpoint(eager=True)
    span_bits = stats.select(F.max(_bit_length(F.col("_max") - F.col("_min")))).first()[0]
    if span_bits is None:
        return stats.select(*group_cols, *[F.lit(None).cast("long").alias(n) for n in probs])

    names = list(probs)
    targets = None
    for name in names:
        t = stats.select(*group_cols, "_min", F.lit(name).alias("_q"), _rank_expr("_n", probs[name]).alias("_k"))
        targets = t if targets is None else targets.unionByName(t)
    shift = int(span_bits)
    targets = (targets.withColumn("_prefix", F.lit(0).cast("long"))
               .withColumn("_shift", F.lit(shift)).checkpoint(eager=True))

    while shift > 0:
        new_shift = max(shift - BITS, 0)
        width = shift - new_shift
        small = broadcast_if_small(targets.select(*group_cols, "_q", "_min", "_prefix", "_k"))
        offset = F.col("_v") - F.col("_min")
        in_prefix = F.shiftright(offset, shift) == F.col("_prefix") if shift < 63 else F.lit(True)
        bucket = F.shiftright(offset, new_shift).bitwiseAND(F.lit((1 << width) - 1))
        counts = (values.join(small, group_cols, "inner").filter(in_prefix)
                  .groupBy(*group_cols, "_q", "_prefix", "_k", bucket.alias("_bucket"))
                  .agg(F.count(F.lit(1)).alias("_c")))
        w = Window.partitionBy(*group_cols, "_q").orderBy("_bucket")
        located = (counts.withColumn("_cum", F.sum("_c").over(w))
                   .filter((F.col("_cum") >= F.col("_k")) & (F.col("_cum") - F.col("_c") < F.col("_k"))))
        narrowed = located.select(
            *group_cols, "_q",
            (F.shiftleft(F.col("_prefix"), width) + F.col("_bucket")).alias("_prefix"),
            (F.col("_k") - (F.col("_cum") - F.col("_c"))).alias("_k"))
        targets = (targets.select(*group_cols, "_q", "_min").join(narrowed, [*group_cols, "_q"], "inner")
                   .checkpoint(eager=True))
        shift = new_shift

    result = targets.select(*group_cols, "_q", (F.col("_min") + F.col("_prefix")).alias("_value"))
    pivoted = result.groupBy(*group_cols).agg(
        *[F.max(F.when(F.col("_q") == n, F.col("_value"))).alias(n) for n in names])
    return pivoted
