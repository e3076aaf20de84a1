"""Token ids of a corpus as Parquet files that can be read in part.

Documents lie in ascending order of id, one row each: the id, the number of
tokens and the list of token ids. Token ids are dictionary-encoded, document
ids and counts delta-encoded. Row groups and pages are kept small enough
that a reader of a few documents skips most of the file by its page index,
and a reader of the counts never touches the token column.
"""

from __future__ import annotations

import zlib

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tagpulse.llm.encoding import encode

ROW_GROUP_BYTES = 32 << 20
PAGE_BYTES = 256 << 10
PAGE_ROWS = 1000


def token_ids(text: str, tokenizer_file: str, end_id: int) -> Column:
    """Column of the token ids of column ``text``, each list ended by ``end_id``."""
    return F.arrow_udf(lambda texts: encode(texts, tokenizer_file, end_id), "array<int>")(text)


def write_tokens(docs: DataFrame, path: str, tokenizer_file: str, end_id: int = 2,
                 id_col: str = "doc_id", text_col: str = "text") -> None:
    """Write the token ids of every document to a new folder ``path``.

    A null text counts as empty and has only the end token; rows with a null
    id come first; repeated rows are all written.
    """
    ordered = docs.select(F.col(id_col).alias("doc_id"), F.col(text_col).alias("text")) \
        .repartitionByRange("doc_id").sortWithinPartitions("doc_id")
    rows = ordered.select("doc_id", token_ids("text", tokenizer_file, end_id).alias("ids"))
    rows.select("doc_id", F.size("ids").cast("bigint").alias("n_tokens"), "ids").write \
        .option("compression", "zstd").option("parquet.writer.version", "v2") \
        .option("parquet.enable.dictionary", "false").option("parquet.enable.dictionary#ids.list.element", "true") \
        .option("parquet.block.size", ROW_GROUP_BYTES).option("parquet.page.size", PAGE_BYTES) \
        .option("parquet.page.row.count.limit", PAGE_ROWS).parquet(path)


def _crc(ids: pa.Array) -> pa.Array:
    data, at = memoryview(np.ascontiguousarray(ids.values.to_numpy().astype("<u4"))).cast("B"), (ids.offsets.to_numpy() * 4).tolist()
    return pa.array([zlib.crc32(data[a:b]) for a, b in zip(at, at[1:])], pa.int64())


def ids_crc32(ids: str) -> Column:
    """Column of the CRC-32 of each list of ids, taken as little-endian unsigned 32-bit numbers."""
    return F.arrow_udf(_crc, "bigint")(ids)


def read_tokens(spark: SparkSession, path: str) -> DataFrame:
    """``doc_id``, ``n_tokens`` and ``ids`` as written; filters and column choices reach the files."""
    return spark.read.parquet(path)


def token_index(spark: SparkSession, path: str) -> DataFrame:
    """Per document, in file order: ``doc_id``, ``start`` (ids before it), ``n_tokens`` and ``ids_crc32``.

    Counts are summed up within each file and added to those of the files
    before it, which come from the count column alone.
    """
    # A task may write several files, numbered after the last c; the random part of the name may have others.
    number = lambda pattern: F.regexp_extract("_metadata.file_name", pattern, 1).cast("bigint")
    part = (F.shiftleft(number(r"part-(\d+)"), 32) + number(r"-c(\d+)\.")).alias("part")
    files = read_tokens(spark, path).select(part, "n_tokens").groupBy("part").agg(F.sum("n_tokens").alias("n"))
    order = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)  # a row for each file
    before = files.select("part", F.coalesce(F.sum("n").over(order), F.lit(0)).alias("before"))
    rows = read_tokens(spark, path).select(part, F.col("_metadata.row_index").alias("row"), "doc_id", "n_tokens",
                                           ids_crc32("ids").alias("ids_crc32"))
    within = Window.partitionBy("part").orderBy("row").rowsBetween(Window.unboundedPreceding, -1)
    return rows.withColumn("within", F.coalesce(F.sum("n_tokens").over(within), F.lit(0))).join(before, "part") \
        .select("doc_id", (F.col("before") + F.col("within")).alias("start"), "n_tokens", "ids_crc32")
