"""Iterative jobs over the hashtag co-occurrence graph and the topic catalogue.

Each round is a DataFrame join and aggregation over the edge list; the
driver only decides whether to run another round, from one count or one
maximum. Round results are checkpointed to the shared checkpoint folder
every few rounds so the lineage stays short and a lost executor costs at
most those rounds.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tagpulse.operators.components import connected_components
from tagpulse.operators.joins import broadcast_if_small
from tagpulse.operators.posts import post_tags, tag_occurrences
from tagpulse.plans import common
from tagpulse.plans.tags import cooccurrence_counts
from tagpulse.session import checkpoint_root

COMPONENT_MIN_POSTS = 5
DAMPING = 0.85
RANK_TOLERANCE = 1e-12
RANK_MAX_ROUNDS = 300
ROUNDS_PER_CHECKPOINT = 5
EXPAND_MIN_POSTS = 20


def hashtag_components(spark: SparkSession, tables: str) -> DataFrame:
    """Tags joined by co-occurring in at least 5 posts, grouped into connected components."""
    edges = cooccurrence_counts(post_tags(common.feed(spark, tables), ()), min_posts=COMPONENT_MIN_POSTS)
    labels = connected_components(edges, "tag_a", "tag_b").withColumnRenamed("node", "hashtag")
    sizes = labels.groupBy("component").agg(F.count(F.lit(1)).alias("size"))
    return labels.join(sizes, "component").select("hashtag", "component", "size")


def weighted_rank(edges: DataFrame, damping: float = DAMPING) -> DataFrame:
    """hashtag, rank and degree: the fixed point of damped rank propagation over weighted edges."""
    checkpoint_root(edges.sparkSession)
    directed = edges.select(F.col("tag_a").alias("src"), F.col("tag_b").alias("dst"), F.col("posts").alias("w")) \
        .unionByName(edges.select(F.col("tag_b").alias("src"), F.col("tag_a").alias("dst"), F.col("posts").alias("w"))) \
        .checkpoint()
    strength = directed.groupBy("src").agg(F.sum("w").alias("strength"), F.count(F.lit(1)).alias("degree"))
    # Each edge carries rank from src to dst in proportion to w / W(src). A node's row for itself carries
    # its state, so that a round reads the ranks of the last one once.
    own = strength.select("src", F.col("src").alias("dst"), F.lit(0.0).alias("share"), "degree")
    flows = directed.join(strength.drop("degree"), "src").select(
        "src", "dst", (F.col("w") / F.col("strength")).alias("share"), F.lit(None).cast("bigint").alias("degree")) \
        .unionByName(own).checkpoint()
    nodes = flows.filter("degree is not null").select(F.col("src").alias("hashtag"), "degree")
    n = nodes.count()
    start = F.lit(1.0 / n if n else 0.0)
    ranks = nodes.select("hashtag", "degree", start.alias("rank"))
    for round_no in range(1, RANK_MAX_ROUNDS + 1):
        sums = flows.join(ranks.select(F.col("hashtag").alias("src"), "rank"), "src") \
            .groupBy(F.col("dst").alias("hashtag")).agg(
                F.max("degree").alias("degree"), F.sum(F.col("rank") * F.col("share")).alias("inflow"),
                F.max(F.when(F.col("degree").isNotNull(), F.col("rank"))).alias("before"))
        ranks = sums.select("hashtag", "degree", ((1.0 - damping) * start + damping * F.col("inflow")).alias("rank"), "before")
        if round_no % ROUNDS_PER_CHECKPOINT == 0:
            ranks = ranks.checkpoint()
            change = ranks.agg(F.max(F.abs(F.col("rank") - F.col("before")) / F.col("rank"))).first()[0]
            if change is None or change < RANK_TOLERANCE:
                return ranks.select("hashtag", "rank", F.col("degree").cast("bigint"))
    raise RuntimeError(f"ranks still change after {RANK_MAX_ROUNDS} rounds")


def hashtag_rank(spark: SparkSession, tables: str) -> DataFrame:
    """Centrality of every co-occurring tag in the post-weighted co-occurrence graph."""
    edges = cooccurrence_counts(post_tags(common.feed(spark, tables), ()))
    return weighted_rank(edges)


def expand_topic_tags(spark: SparkSession, tables: str) -> DataFrame:
    """Grow each topic's tag set with uncatalogued tags whose posts mostly belong to it.

    Round r adds tag t to topic T when t is in no set yet, at least 20
    posts carry t, and at least half of them carry a tag of T's set as it
    stood at the start of the round. Stops after a round that adds nothing.
    """
    checkpoint_root(spark)
    cat = common.catalogue(spark, tables)
    pairs = tag_occurrences(post_tags(common.feed(spark, tables), ()), carry=()) \
        .select("post_id", "hashtag").distinct().checkpoint(eager=True)
    tag_posts = pairs.groupBy("hashtag").agg(F.count(F.lit(1)).alias("tag_posts")) \
        .filter(F.col("tag_posts") >= EXPAND_MIN_POSTS).checkpoint(eager=True)
    sets = cat.select("topic", "hashtag", F.lit(0).alias("round")).checkpoint(eager=True)
    round_no = 0
    while True:
        round_no += 1
        member_tags = sets.select("hashtag").distinct()
        post_topics = pairs.join(broadcast_if_small(sets.select("topic", "hashtag")), "hashtag") \
            .select("post_id", "topic").distinct()
        candidates = pairs.join(tag_posts, "hashtag").join(broadcast_if_small(member_tags), "hashtag", "left_anti")
        support = candidates.join(post_topics, "post_id").groupBy("hashtag", "topic").agg(
            F.count(F.lit(1)).alias("in_topic"), F.first("tag_posts").alias("tag_posts"))
        added = support.filter(2 * F.col("in_topic") >= F.col("tag_posts")) \
            .select("topic", "hashtag", F.lit(round_no).alias("round")).checkpoint(eager=True)
        if added.count() == 0:
            return sets
        sets = sets.unionByName(added).checkpoint(eager=True)
