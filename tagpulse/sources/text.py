"""Text files of relayed lines and per-batch reports.

Lines are split on line feed only, so a carriage return at the end of a line
stays part of it (the default reader would treat a lone CR as a break).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F


def read_report_lines(spark: SparkSession, path: str) -> DataFrame:
    """Report text files under ``path``: source_path, line_no (0-based), line."""
    # A file is read in order within each split; (path, split start, row id)
    # therefore orders lines as they stand in the file.
    raw = spark.read.option("lineSep", "\n").option("recursiveFileLookup", "true").text(path).select(
        F.col("_metadata.file_path").alias("source_path"), F.col("_metadata.file_block_start").alias("_split_start"),
        F.monotonically_increasing_id().alias("_row"), "value")
    # Lines of one file share a window partition; report files are small.
    w = Window.partitionBy("source_path").orderBy("_split_start", "_row")
    return raw.select("source_path", (F.row_number().over(w) - 1).cast("int").alias("line_no"), F.col("value").alias("line"))
