"""Tables that are replaced as a whole while other jobs read them.

Each write adds a version beside the earlier ones. The latest version whose
write was finished is the table, so readers never see half of one, and a
write that fails leaves the table as it was. Earlier versions stay for the
readers that started on them, until whoever owns the table removes them.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession

from tagpulse.streaming.batches import complete_folders


def write_version(rows: DataFrame, table: str) -> None:
    """Make ``rows`` the content of the table in folder ``table``; they may come from the table itself."""
    earlier = complete_folders(rows.sparkSession, f"{table}/v*-*")
    number = int(earlier[-1].rsplit("/v", 1)[1].split("-")[0]) + 1 if earlier else 1
    rows.write.parquet(f"{table}/v{number:08d}-{uuid.uuid4().hex[:12]}")


def read_version(spark: SparkSession, table: str) -> DataFrame:
    """The content of the table in folder ``table``."""
    versions = complete_folders(spark, f"{table}/v*-*")
    if not versions:
        raise FileNotFoundError(f"{table} holds no finished version of a table")
    return spark.read.parquet(versions[-1])
