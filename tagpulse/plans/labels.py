"""Human sentiment labels: consensus, annotator agreement, scorer evaluation,
word weights learned from labels, and a trained classifier."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tagpulse.functions.sentiment import tokens
from tagpulse.functions.text import clean_text
from tagpulse.operators.joins import broadcast_if_small
from tagpulse.operators.posts import distinct_posts, valid_records
from tagpulse.plans import common
from tagpulse.sources.tables import read_table

MIN_WORD_POSTS = 20


def labels(spark: SparkSession, tables: str) -> DataFrame:
    """Distinct (post, annotator, label) rows with a label (exact copies once, skips dropped)."""
    return (read_table(spark, tables, "post_labels").filter(F.col("label").isNotNull())
            .select("post_id", "annotator_id", "label").distinct())


def consensus_labels(spark: SparkSession, tables: str) -> DataFrame:
    """One consensus label per labelled post and how strongly annotators agree."""
    return consensus_table(labels(spark, tables))


def consensus_table(label_rows: DataFrame) -> DataFrame:
    """post_id, annotators, consensus, agreement from distinct labelled rows.

    Each post's votes are counted per label, then folded per post: the most
    common label wins only when no other label has as many votes.
    """
    per_label = label_rows.groupBy("post_id", "label").agg(F.count(F.lit(1)).alias("votes"))
    per_post = per_label.groupBy("post_id").agg(
        F.sum("votes").alias("annotators"),
        F.max("votes").alias("top"),
        F.collect_list(F.struct("votes", "label")).alias("_tally"))
    # A post has at most three label values, so the tally is tiny.
    winners = F.filter("_tally", lambda t: t["votes"] == F.col("top"))
    return per_post.select(
        "post_id", F.col("annotators").cast("bigint").alias("annotators"),
        F.when(F.size(winners) == 1, F.get(winners, 0)["label"]).alias("consensus"),
        (F.col("top") / F.col("annotators")).alias("agreement"))


def annotator_agreement(spark: SparkSession, tables: str) -> DataFrame:
    """Per annotator: posts labelled, skipped, compared with a consensus, and agreement."""
    raw = read_table(spark, tables, "post_labels").select("post_id", "annotator_id", "label").distinct()
    labelled = raw.filter(F.col("label").isNotNull())
    cons = consensus_table(labelled).filter((F.col("annotators") >= 2) & F.col("consensus").isNotNull())
    compared = labelled.join(cons.select("post_id", "consensus"), "post_id", "left")
    per_annotator = compared.groupBy("annotator_id").agg(
        F.count_distinct("post_id").alias("labeled"),
        F.count_distinct(F.when(F.col("consensus").isNotNull(), F.col("post_id"))).alias("compared"),
        F.count_distinct(F.when(F.col("consensus") == F.col("label"), F.col("post_id"))).alias("_agree"))
    skipped = (raw.filter(F.col("label").isNull()).groupBy("annotator_id")
               .agg(F.count_distinct("post_id").alias("skipped")))
    annotators = raw.select("annotator_id").distinct()
    out = annotators.join(per_annotator, "annotator_id", "left").join(skipped, "annotator_id", "left")
    return out.select(
        "annotator_id",
        F.coalesce("labeled", F.lit(0)).cast("bigint").alias("labeled"),
        F.coalesce("skipped", F.lit(0)).cast("bigint").alias("skipped"),
        F.coalesce("compared", F.lit(0)).cast("bigint").alias("compared"),
        F.try_divide(F.col("_agree").cast("double"), F.col("compared")).alias("agreement"))


def _labelled_scores(spark: SparkSession, tables: str) -> DataFrame:
    cons = consensus_table(labels(spark, tables)).filter(F.col("consensus").isNotNull())
    # Only labelled posts are scored: semi join the feed on the labelled ids first.
    records = valid_records(common.feed_for_text(spark, tables)).join(
        broadcast_if_small(cons.select("post_id")), "post_id", "left_semi")
    scored = common.scored_posts(records, common.lexicon(spark, tables))
    return cons.join(scored.select("post_id", "label"), "post_id")


def evaluate_lexicon_scorer(spark: SparkSession, tables: str) -> DataFrame:
    """Confusion counts of human consensus against the lexicon scorer's label."""
    both = _labelled_scores(spark, tables)
    return both.groupBy(F.col("consensus").alias("human"), F.col("label").alias("predicted")).agg(
        F.count(F.lit(1)).alias("posts"))


def word_polarity_from_labels(spark: SparkSession, tables: str) -> DataFrame:
    """Per token in at least 20 clearly labelled posts: posts by side, log odds, lexicon score."""
    cons = consensus_table(labels(spark, tables)).filter(F.col("consensus").isin(1, -1))
    records = valid_records(common.feed_for_text(spark, tables)).join(
        broadcast_if_small(cons.select("post_id")), "post_id", "left_semi")
    posts = distinct_posts(records, ["text"])
    toks = posts.select("post_id", F.explode(F.array_distinct(tokens(clean_text(F.col("text"))))).alias("token"))
    per_post = toks.join(cons.select("post_id", "consensus"), "post_id")
    counts = per_post.groupBy("token").agg(
        F.count_if(F.col("consensus") == 1).alias("pos_posts"),
        F.count_if(F.col("consensus") == -1).alias("neg_posts"))
    frequent = counts.filter(F.col("pos_posts") + F.col("neg_posts") >= MIN_WORD_POSTS)
    lex = common.lexicon(spark, tables).select(F.lower("word").alias("token"), F.col("score").alias("lexicon_score"))
    out = frequent.join(broadcast_if_small(lex), "token", "left")
    return out.select("token", "pos_posts", "neg_posts",
                      F.log((F.col("pos_posts") + 1) / (F.col("neg_posts") + 1)).alias("log_odds"),
                      "lexicon_score")


# Classifier settings: hashed token counts, inverse document weights, multinomial logistic regression.
CLASSIFIER_FEATURES = 1 << 16
CLASSIFIER_ITERATIONS = 50
CLASSIFIER_REGULARISATION = 0.01
HOLDOUT_BUCKETS = 5


def train_sentiment_classifier(spark: SparkSession, tables: str) -> DataFrame:
    """A classifier trained on consensus-labelled posts, applied to every post.

    Posts with a consensus label are split by a hash of the post id: one
    bucket in five is held out for evaluation and the rest train a Spark ML
    pipeline (tokens of the cleaned text, hashed term counts, IDF weights,
    multinomial logistic regression). Every post gets a predicted label and
    its probability; ``in_training`` marks training posts and ``human``
    holds the consensus label where there is one.
    """
    from pyspark.ml import Pipeline
    from pyspark.ml.classification import LogisticRegression
    from pyspark.ml.feature import HashingTF, IDF

    cons = consensus_table(labels(spark, tables)).filter(F.col("consensus").isNotNull())
    posts = distinct_posts(valid_records(common.feed_for_text(spark, tables)), ["text"]) \
        .withColumn("tokens", tokens(clean_text(F.col("text"))))
    labelled = posts.join(cons.select("post_id", F.col("consensus").alias("human")), "post_id", "left") \
        .withColumn("in_training", F.col("human").isNotNull()
                    & (F.pmod(F.xxhash64("post_id"), F.lit(HOLDOUT_BUCKETS)) != 0))
    train = labelled.filter("in_training").withColumn("class", (F.col("human") + 1).cast("double"))
    pipeline = Pipeline(stages=[
        HashingTF(inputCol="tokens", outputCol="tf", numFeatures=CLASSIFIER_FEATURES),
        IDF(inputCol="tf", outputCol="features"),
        LogisticRegression(featuresCol="features", labelCol="class", family="multinomial",
                           maxIter=CLASSIFIER_ITERATIONS, regParam=CLASSIFIER_REGULARISATION),
    ])
    model = pipeline.fit(train)
    from pyspark.ml.functions import vector_to_array
    scored = model.transform(labelled)
    return scored.select(
        "post_id", (F.col("prediction").cast("int") - 1).alias("predicted"),
        F.array_max(vector_to_array("probability")).alias("probability"),
        "human", "in_training")
