"""Connected components of a graph given as an edge list.

Alternates two kinds of rewiring, each one aggregation and one join: a *large
star* links a node's larger neighbours to its smallest one, a *small star*
does the same for its smaller neighbours. After a number of rounds that
grows with the logarithm of the longest path, every node points straight at
the smallest node of its component. Minimums are taken before the shuffle,
and a hub's edges are split by adaptive execution, so no task holds all the
edges of a node.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tagpulse.session import checkpoint_root


def _large_star(edges: DataFrame) -> DataFrame:
    both = edges.unionByName(edges.select(F.col("low").alias("high"), F.col("high").alias("low")))
    least = both.groupBy("high").agg(F.min("low").alias("least")).select("high", F.least("least", "high").alias("least"))
    return both.filter("low > high").join(least, "high").select(F.col("low").alias("high"), F.col("least").alias("low")).distinct()


def _small_star(edges: DataFrame) -> DataFrame:
    least = edges.groupBy("high").agg(F.min("low").alias("least"))
    rest = edges.join(least, "high").filter("low > least").select(F.col("low").alias("high"), F.col("least").alias("low"))
    return rest.unionByName(least.withColumnRenamed("least", "low")).distinct()


def connected_components(edges: DataFrame, a: str, b: str) -> DataFrame:
    """``node`` and ``component`` (its smallest node) for every node that has an edge.

    ``a`` and ``b`` name the ends of each edge. Edges with a null end are
    ignored; a node linked only to itself is a component of its own.
    """
    checkpoint_root(edges.sparkSession)
    ends = edges.select(F.greatest(a, b).alias("high"), F.least(a, b).alias("low")) \
        .filter(F.col(a).isNotNull() & F.col(b).isNotNull()).distinct().checkpoint()
    links, before = ends.filter("high > low"), None
    while True:
        links = _small_star(_large_star(links)).checkpoint()
        now = tuple(links.agg(F.count(F.lit(1)), F.bit_xor(F.xxhash64("high", "low"))).first())
        if now == before:
            break
        before = now
    members = links.select(F.col("high").alias("node"), F.col("low").alias("component"))
    roots = ends.select(F.explode(F.array("high", "low")).alias("node")).distinct().join(members, "node", "left_anti")
    return members.unionByName(roots.select("node", F.col("node").alias("component")))
