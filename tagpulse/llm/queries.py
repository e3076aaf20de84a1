"""The operators of this package applied to the tables of a folder.

Each function takes the session and the folder and returns one DataFrame.
Tokenizer files are looked for in the folder that TOKENIZER_DIR names.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tagpulse.llm import (
    collocations,
    decontamination,
    packing,
    secret_scan,
    simhash,
    substring_dedup,
    token_counts,
    token_files,
    toxicity,
    warc,
)
from tagpulse.session import new_work_dir

TOKEN_LIMIT = 4096
#: Bytes of a page's record that one segment of an archive holds.
SEGMENT_BYTES = 16 << 10
#: Documents with at least this probability of being toxic are taken for toxic.
TOXIC = 0.3


def tokenizer_file(name: str) -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def documents(spark: SparkSession, tables: str) -> DataFrame:
    return spark.read.parquet(f"{tables}/documents.parquet")


def packed_sequences(spark: SparkSession, tables: str) -> DataFrame:
    """Where every piece of every document stands in the packed sequences."""
    rows = packing.pack(documents(spark, tables), tokenizer_file("word_bpe_49k.json"))
    return rows.select("doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens", "sequence_id", "offset")


def document_token_counts(spark: SparkSession, tables: str) -> DataFrame:
    """The size of each document in bytes and tokens, and whether it is over the limit."""
    counted = documents(spark, tables).select(
        "doc_id", F.coalesce(F.octet_length("text"), F.lit(0)).cast("bigint").alias("n_bytes"),
        token_counts.token_count("text", tokenizer_file("piece_bpe_32k.model")).alias("n_tokens"))
    return counted.withColumn("over_limit", F.col("n_tokens") > TOKEN_LIMIT)


def token_file_index(spark: SparkSession, tables: str) -> DataFrame:
    """Write all documents to token files and read back where each one's ids are, with a checksum."""
    path = f"{new_work_dir(spark, 'token-files')}/tokens"
    token_files.write_tokens(documents(spark, tables), path, tokenizer_file("byte_bpe_50k.json"))
    return token_files.token_index(spark, path)


def near_duplicate_documents(spark: SparkSession, tables: str) -> DataFrame:
    """The fingerprint of each document and the group of near copies it is in."""
    found = simhash.near_duplicates(documents(spark, tables))
    return found.select("doc_id", F.lpad(F.lower(F.hex("fingerprint")), 16, "0").alias("fingerprint"), "component_id")


def toxicity_scores(spark: SparkSession, tables: str) -> DataFrame:
    """The probability that each document is toxic, learned without a quarter of the labels."""
    docs = documents(spark, tables)
    held_out = F.crc32(F.col("doc_id").cast("string")) % 4 == 2
    model = toxicity.fit(docs, spark.read.parquet(f"{tables}/labels.parquet").filter(~held_out))
    scored = docs.select("doc_id", held_out.alias("held_out"), toxicity.evidence("text", model).alias("evidence"))
    return scored.select("doc_id", "held_out", model.value.probability(F.col("evidence")).alias("score")) \
        .withColumn("predicted", (F.col("score") >= TOXIC).cast("int"))


def benchmark_leaks(spark: SparkSession, tables: str) -> DataFrame:
    """Each document that holds a copy of a benchmark item, with the item and how alike they are."""
    docs = documents(spark, tables)
    found = decontamination.leaked_items(docs, spark.read.parquet(f"{tables}/benchmark.parquet"))
    return docs.select("doc_id", F.explode(found).alias("leak")).select("doc_id", "leak.*")


def documents_without_repeats(spark: SparkSession, tables: str) -> DataFrame:
    """How many words each document has and loses to earlier ones, and a digest of what is left."""
    left = substring_dedup.remove_repeats(documents(spark, tables).select("doc_id", "text"))
    return left.select("doc_id", "n_words", "n_removed", F.sha2("text", 256).alias("kept_sha256"))


def archived_pages(spark: SparkSession, tables: str) -> DataFrame:
    """Write all pages to web archives and read back what each record holds or refers to.

    Longer pages are spread over several segments; a record that doesn't come back whole is an error.
    """
    path = f"{new_work_dir(spark, 'archives')}/warc"
    pages = spark.read.parquet(f"{tables}/pages.parquet")
    warc.write_archives(pages.select("page_id", "url", F.encode("html", "UTF-8").alias("payload")), path, segment_bytes=SEGMENT_BYTES)
    whole = F.when(F.col("complete"), F.col("record_type")).otherwise(F.raise_error(F.concat(F.lit("incomplete record "), "record_id")))
    number = lambda name: F.regexp_extract(name, r"(-?\d+)>$", 1).try_cast("bigint")
    return warc.read_pages(spark, path).select(
        number("record_id").alias("page_id"), "payload_bytes", "payload_digest", whole.alias("record_type"), number("refers_to").alias("refers_to"))


def language_phrases(spark: SparkSession, tables: str) -> DataFrame:
    """The phrases of each language that stand together most beyond chance."""
    found = collocations.collocations(documents(spark, tables))
    return found.select("lang", F.col("rank").cast("bigint").alias("rank"), "phrase", F.col("n").alias("a"), "l", "r", F.col("n_words").alias("n"), "score")


def document_secrets(spark: SparkSession, tables: str) -> DataFrame:
    """Where each document holds credentials. A source counts as their owner, each of its languages as a repository."""
    found = secret_scan.find_secrets(documents(spark, tables), F.concat_ws("/", "source", "lang"), F.col("source"))
    listed = lambda x: F.array_join(F.transform(x, lambda f: F.concat_ws(":", f["kind"], f["start"], f["end"])), ",")
    keyed = F.filter("findings", lambda f: f["kind"].isin(*secret_scan.KEYED))
    kinds = F.transform("findings", lambda f: f["kind"])
    counts = [F.size(F.filter(kinds, lambda x: x == F.lit(kind))).cast("bigint").alias(f"n_{kind}") for kind in secret_scan.KEYED]
    return found.select("doc_id", *counts, F.sha2(listed(keyed), 256).alias("base_sha256"), listed("findings").alias("spans"))
