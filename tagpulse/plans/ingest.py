"""Load landed feed files: good posts to a table, broken records to quarantine, and an account of every file."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tagpulse.operators.posts import ingest_posts
from tagpulse.session import new_work_dir
from tagpulse.sources.feed import REJECTIONS, read_landed_records

ACCEPTED = "accepted"


def ingest_landed_files(spark: SparkSession, landing: str, posts_out: str, quarantine_out: str) -> DataFrame:
    """Load every record below ``landing`` and return what became of it, file by file.

    ``posts_out`` gets one row per post, from its first accepted delivery;
    ``quarantine_out`` gets every rejected record as it arrived (``record``)
    with its file and reason. Both must be new folders; loading the same files
    again gives the same tables. A file of blank lines only has no row.

    Columns: landed_file, records, accepted, one count for each reason, and
    new_posts (posts whose first accepted delivery is in the file).
    """
    # Records are parsed once; the outputs are made from the parsed copy.
    parsed = f"{new_work_dir(spark, 'ingest')}/records"
    read_landed_records(spark, landing).withColumn("outcome", F.coalesce("quarantine_reason", F.lit(ACCEPTED))) \
        .drop("quarantine_reason").write.partitionBy("outcome").parquet(parsed)
    records = spark.read.parquet(parsed)
    good = F.col("outcome") == ACCEPTED
    ingest_posts(records.filter(good), carry=["landed_file"]).write.parquet(posts_out)
    records.filter(~good).select("landed_file", F.col("outcome").alias("reason"), "record").write.parquet(quarantine_out)
    new_posts = spark.read.parquet(posts_out).groupBy("landed_file").agg(F.count(F.lit(1)).alias("new_posts"))
    files = records.groupBy("landed_file").agg(
        F.count(F.lit(1)).alias("records"),
        *(F.count_if(F.col("outcome") == outcome).alias(outcome) for outcome in (ACCEPTED, *REJECTIONS)))
    return files.join(new_posts, "landed_file", "left").withColumn("new_posts", F.coalesce("new_posts", F.lit(0)))
