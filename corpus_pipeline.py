"""From raw documents to packed training sequences, in five stages.

Each stage takes what the one before it kept and is written as a table
before the next one starts, so a lost executor or a restart costs one stage
at most. All stages but the last keep the columns of ``documents``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tagpulse.llm import decontamination, packing, simhash, substring_dedup, toxicity
from tagpulse.llm.queries import TOXIC, tokenizer_file
from tagpulse.operators.joins import broadcast_if_small
from tagpulse.session import new_work_dir


def without_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that are not likely to be toxic, judged by a model learned from the labels."""
    model = toxicity.fit(docs, spark.read.parquet(f"{sf_dir}/labels.parquet"))
    return docs.filter(model.value.probability(toxicity.evidence("text", model)) < TOXIC)


def without_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each group of near copies: that with the smallest id, or else one without an id.

    Rows are told apart by all their columns, so different texts may share an
    id. Of rows that are equal in every column one stays.
    """
    row = F.struct(F.col("doc_id").isNull().alias("no_id"), "doc_id", F.xxhash64(*docs.columns).alias("content"))
    keyed = docs.withColumn("_row", row)
    groups = simhash.near_duplicates(keyed, id_col="_row")
    found = groups.groupBy("_row").agg(F.min("component_id").alias("first"), F.count(F.lit(1)).alias("n")) \
        .select("_row", (F.col("_row") == F.col("first")).alias("stays"), "n").filter("n > 1 OR NOT stays").checkpoint()
    alone = keyed.join(broadcast_if_small(found), "_row", "left_anti")
    repeated = keyed.join(broadcast_if_small(found.filter("stays")), "_row", "left_semi").dropDuplicates(["_row"])
    return alone.unionByName(repeated).select(docs.columns)


def without_repeats(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """All documents, without the passages that an earlier one has."""
    left = substring_dedup.remove_repeats(docs, layout=True).select(docs.columns)
    return left.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType))


def without_benchmarks(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that hold no copy of a benchmark item."""
    return docs.filter(F.size(decontamination.leaked_items(docs, spark.read.parquet(f"{sf_dir}/benchmark.parquet"))) == 0)


def packed(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Training sequences: the pieces of documents that each consists of."""
    return packing.pack(docs, tokenizer_file("word_bpe_49k.json"))


STAGES = [
    ("toxicity", without_toxic),
    ("near copies", without_near_copies),
    ("repeated passages", without_repeats),
    ("benchmark items", without_benchmarks),
    ("packing", packed),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages over the documents in folder ``sf_dir``."""
    docs, folder = spark.read.parquet(f"{sf_dir}/documents.parquet"), new_work_dir(spark, "corpus")
    for number, (_, stage) in enumerate(STAGES):
        path = f"{folder}/{number}"
        stage(spark, docs, sf_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
