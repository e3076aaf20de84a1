"""Topic analytics over the scored topic matches.

A match is one (post, tag position, topic); a topic's posts are the distinct
posts with at least one match for it. Matches are built once per job by
:func:`tagpulse.plans.common.scored_matches`: catalogue join and lexicon
scoring per record, then one deduplicating shuffle of small columns.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tagpulse.operators.joins import broadcast_if_small
from tagpulse.operators.posts import (
    distinct_posts,
    hour_start,
    post_tags,
    tag_occurrences,
    utc_hour_index,
    valid_records,
)
from tagpulse.operators.ranking import top_n_per_group
from tagpulse.operators.sentiment import label_counts, normalized_lexicon, with_shares, words_of_texts
from tagpulse.operators.topics import catalogue_tags
from tagpulse.plans import common
from tagpulse.plans.tags import distinct_pairs
from tagpulse.session import checkpoint_root

TOP_AUTHORS = 5
TOP_COMPANIONS = 20
POLAR_EXAMPLES = 5
HISTOGRAM_TOP_BIN = 9


def _matches(spark: SparkSession, tables: str, carry=("created_at", "author_id")) -> DataFrame:
    return common.scored_matches(common.feed_for_text(spark, tables), common.catalogue(spark, tables),
                                 common.lexicon(spark, tables), carry=carry)


def topic_posts(matches: DataFrame) -> DataFrame:
    """Distinct (topic, post) with the per-post columns of the matches."""
    rest = [c for c in matches.columns if c not in ("topic", "post_id", "tag_pos", "hashtag")]
    return matches.groupBy("topic", "post_id").agg(*[F.min(c).alias(c) for c in rest])


def windowed_topic_sentiment(spark: SparkSession, tables: str) -> DataFrame:
    """Per UTC hour of writing and topic: match counts by label and their shares."""
    m = _matches(spark, tables, carry=("created_at",)).withColumn("hour", utc_hour_index("created_at"))
    out = with_shares(label_counts(m, ["hour", "topic"]))
    return out.select(hour_start("hour").alias("window_start"), "topic", "total", "negative", "neutral",
                      "positive", "negative_share", "neutral_share", "positive_share")


def repost_sentiment_split(spark: SparkSession, tables: str) -> DataFrame:
    """Per topic and original/repost: match counts by label."""
    m = _matches(spark, tables, carry=("repost_of",)).withColumn("is_repost", F.col("repost_of").isNotNull())
    return label_counts(m, ["topic", "is_repost"])


def per_topic_hashtag_breakdown(spark: SparkSession, tables: str) -> DataFrame:
    """Per topic and catalogue tag: matches and distinct posts."""
    m = common.matches(common.feed(spark, tables), common.catalogue(spark, tables), carry=())
    per_post = m.groupBy("topic", "hashtag", "post_id").agg(F.count(F.lit(1)).alias("n"))
    return per_post.groupBy("topic", "hashtag").agg(F.sum("n").alias("occurrences"),
                                                    F.count(F.lit(1)).alias("posts"))


def top_authors_per_topic(spark: SparkSession, tables: str) -> DataFrame:
    """Per topic: the five authors with most matching posts and their share."""
    m = common.matches(common.feed(spark, tables), common.catalogue(spark, tables), carry=("author_id",))
    tp = topic_posts(m)
    per_author = tp.groupBy("topic", "author_id").agg(F.count(F.lit(1)).alias("posts"))
    totals = tp.groupBy("topic").agg(F.count(F.lit(1)).alias("topic_posts"))
    top = top_n_per_group(per_author, ["topic"], [F.col("posts").desc(), F.col("author_id").asc()], TOP_AUTHORS)
    # One row per topic: a lookup table bounded by the catalogue.
    top = top.join(broadcast_if_small(totals), "topic")
    return top.select("topic", "rank", "author_id", "posts",
                      (F.col("posts") / F.col("topic_posts")).alias("share"))


def topic_overlap_posts(spark: SparkSession, tables: str) -> DataFrame:
    """Per unordered pair of topics: posts belonging to both."""
    m = common.matches(common.feed(spark, tables), common.catalogue(spark, tables), carry=())
    per_post = m.groupBy("post_id").agg(F.array_sort(F.collect_set("topic")).alias("topics"))
    pairs = per_post.filter(F.size("topics") >= 2).select(F.explode(distinct_pairs(F.col("topics"))).alias("p"))
    return pairs.groupBy(F.col("p.a").alias("topic_a"), F.col("p.b").alias("topic_b")).agg(
        F.count(F.lit(1)).alias("posts"))


def untracked_companion_tags(spark: SparkSession, tables: str) -> DataFrame:
    """Per topic: the twenty uncatalogued tags seen on most of the topic's posts."""
    cat = common.catalogue(spark, tables)
    feed = common.feed(spark, tables)
    tp = common.matches(feed, cat, carry=()).select("topic", "post_id").distinct()
    tags = tag_occurrences(post_tags(feed, ()), carry=()).select("post_id", "hashtag").distinct()
    untracked = tags.join(broadcast_if_small(catalogue_tags(cat)), "hashtag", "left_anti")
    counts = tp.join(untracked, "post_id").groupBy("topic", "hashtag").agg(F.count(F.lit(1)).alias("posts"))
    top = top_n_per_group(counts, ["topic"], [F.col("posts").desc(), F.col("hashtag").asc()], TOP_COMPANIONS)
    return top.select("topic", "rank", "hashtag", "posts")


def lexicon_coverage(spark: SparkSession, tables: str) -> DataFrame:
    """Per topic: posts, posts with a lexicon hit, coverage and posts with a negated hit."""
    tp = topic_posts(_matches(spark, tables, carry=()))
    out = tp.groupBy("topic").agg(
        F.count(F.lit(1)).alias("posts"),
        F.count_if(F.col("hits") > 0).alias("posts_with_hits"),
        F.count_if(F.col("negated_hits") > 0).alias("negated_posts"))
    return out.select("topic", "posts", "posts_with_hits",
                      (F.col("posts_with_hits") / F.col("posts")).alias("coverage"), "negated_posts")


def polarity_bins(hit_sum, hits):
    """floor(s / (200 h)) in exact integer arithmetic, capped at 9; 0 without hits."""
    d = F.lit(200).cast("long") * hits
    floor_div = ((hit_sum - F.pmod(hit_sum, d)) / d).cast("long")
    return F.when(hits > 0, F.least(floor_div, F.lit(HISTOGRAM_TOP_BIN))).otherwise(F.lit(0)).cast("int")


def polarity_histogram(spark: SparkSession, tables: str) -> DataFrame:
    """Per topic: posts in each tenth-wide polarity bin from -1 to 1."""
    tp = topic_posts(_matches(spark, tables, carry=()))
    binned = tp.withColumn("bin", polarity_bins(F.col("hit_sum"), F.col("hits")))
    out = binned.groupBy("topic", "bin").agg(F.count(F.lit(1)).alias("posts"))
    return out.select("topic", "bin", (F.col("bin") / 10.0).alias("bin_low"), "posts")


def approx_polarity_quantiles(spark: SparkSession, tables: str) -> DataFrame:
    """Per topic: exact post count and sketch quartiles and 90th percentile of polarity."""
    tp = topic_posts(_matches(spark, tables, carry=()))
    q = F.percentile_approx("polarity", [0.25, 0.5, 0.75, 0.9], 10_000)
    out = tp.groupBy("topic").agg(F.count(F.lit(1)).alias("posts"), q.alias("q"))
    return out.select("topic", "posts", *[F.col("q")[i].alias(n) for i, n in enumerate(("p25", "p50", "p75", "p90"))])


def most_polar_posts(spark: SparkSession, tables: str) -> DataFrame:
    """Per topic: the five most positive and five most negative posts with their text."""
    tp = topic_posts(_matches(spark, tables, carry=()))
    polar = tp.filter(F.col("polarity") != 0).withColumn(
        "direction", F.when(F.col("polarity") > 0, "positive").otherwise("negative"))
    checkpoint_root(spark)
    # At most ten posts per topic, kept so that the feed is scored once; their text is fetched
    # with a size-checked broadcast semi join.
    chosen = top_n_per_group(polar, ["topic", "direction"], [F.abs("polarity").desc(), F.col("post_id").asc()],
                             POLAR_EXAMPLES).select("topic", "direction", "rank", "post_id", "polarity").checkpoint()
    ids = broadcast_if_small(chosen.select("post_id").distinct())
    texts = distinct_posts(valid_records(common.feed(spark, tables)).join(ids, "post_id", "left_semi"), ["text"])
    return chosen.join(texts, "post_id", "left").select("topic", "direction", "rank", "post_id", "polarity", "text")


def lexicon_word_hits(spark: SparkSession, tables: str) -> DataFrame:
    """Per topic and lexicon word: hits, negated hits and posts with a hit."""
    feed = common.feed_for_text(spark, tables)
    cat = common.catalogue(spark, tables)
    tp = common.matches(feed, cat, carry=()).select("topic", "post_id").distinct()
    lex = normalized_lexicon(common.lexicon(spark, tables)).select(F.col("word").alias("token"))
    posts = distinct_posts(valid_records(feed).join(tp.select("post_id").distinct(), "post_id", "left_semi"),
                           ["text"])
    hits = words_of_texts(posts, ["post_id"]).join(broadcast_if_small(lex), "token", "inner")
    per_post_word = hits.groupBy("post_id", F.col("token").alias("word")).agg(
        F.count(F.lit(1)).alias("hits"), F.count_if("negated").alias("negated_hits"))
    joined = per_post_word.join(tp, "post_id")
    return joined.groupBy("topic", "word").agg(
        F.sum("hits").alias("hits"), F.sum("negated_hits").alias("negated_hits"),
        F.count(F.lit(1)).alias("posts"))
