"""Micro-batch plumbing shared by the streaming jobs.

Jobs run as Structured Streaming queries over landing folders, with a
checkpoint that records which files each micro-batch took. Each batch's
output goes to its own folder, ``<out>/batch_id=<n>``, written in overwrite
mode: when a batch is replayed after a failure it rewrites exactly its own
folder, so the final output holds every batch once.

A job runs until it has caught up with the files that are there, or goes on
looking for new ones until it is told to stop. What carries over from batch to
batch is in :mod:`tagpulse.streaming.state`.
"""

from __future__ import annotations

import threading
from collections.abc import Callable, Iterator
from contextlib import AbstractContextManager, contextmanager

from pyspark.errors import StreamingQueryException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

BATCH_COLUMN = "batch_id"
# Session setting: the most tasks that look up the files of one read.
LISTING_TASKS = "spark.sql.sources.parallelPartitionDiscovery.parallelism"
# Session setting: the parts that a new stream keeps its windows and seen keys in.
STATE_PARTS = "spark.sql.shuffle.partitions"


def _fs(spark: SparkSession, path: str):
    jpath = spark._jvm.org.apache.hadoop.fs.Path(path)
    return jpath.getFileSystem(spark._jsc.hadoopConfiguration()), jpath


def qualified(spark: SparkSession, path: str) -> str:
    """``path`` as the fully qualified URI that file metadata reports."""
    fs, jpath = _fs(spark, path)
    return fs.makeQualified(jpath).toString().rstrip("/")


def exists(spark: SparkSession, path: str) -> bool:
    fs, jpath = _fs(spark, path)
    return bool(fs.exists(jpath))


def make_folder(spark: SparkSession, path: str) -> None:
    """Make a folder unless it is there."""
    fs, jpath = _fs(spark, path)
    fs.mkdirs(jpath)


def complete_folders(spark: SparkSession, pattern: str) -> list[str]:
    """The folders matching ``pattern`` whose write was finished."""
    fs, jpath = _fs(spark, f"{pattern}/_SUCCESS")
    return sorted(status.getPath().getParent().toString() for status in fs.globStatus(jpath) or ())


def batch_folder(root: str, batch_id: int) -> str:
    return f"{root.rstrip('/')}/{BATCH_COLUMN}={batch_id}"


def write_batch(df: DataFrame, root: str, batch_id: int, fmt: str = "parquet") -> None:
    """Write one batch's rows to its own folder, replacing an earlier attempt."""
    df.write.mode("overwrite").format(fmt).save(batch_folder(root, batch_id))


def read_batches(spark: SparkSession, root: str, schema: str | None = None,
                 before: int | None = None) -> DataFrame | None:
    """All batch folders under ``root`` (only those before ``before``), or None."""
    if not exists(spark, root):
        return None
    reader = spark.read.option("basePath", root)
    if schema:
        reader = reader.schema(f"{schema}, {BATCH_COLUMN} bigint")
    try:
        df = reader.parquet(f"{root.rstrip('/')}/{BATCH_COLUMN}=*")
    except Exception as exc:
        if "PATH_NOT_FOUND" in str(exc) or "UNABLE_TO_INFER_SCHEMA" in str(exc):
            return None
        raise
    return df if before is None else df.filter(F.col(BATCH_COLUMN) < before)


def read_text_file(spark: SparkSession, path: str) -> str:
    """The content of one small file."""
    fs, jpath = _fs(spark, path)
    stream = fs.open(jpath)
    try:
        return spark._jvm.org.apache.commons.io.IOUtils.toString(stream, "UTF-8")
    finally:
        stream.close()


def write_text_file(spark: SparkSession, path: str, text: str) -> None:
    """Write one small file, replacing an earlier attempt."""
    fs, jpath = _fs(spark, path)
    stream = fs.create(jpath, True)
    try:
        stream.write(bytearray(text.encode()))
    finally:
        stream.close()


def changed_at(spark: SparkSession, path: str) -> int:
    """When a file was last written, in milliseconds by its store's clock; 0 if there is none."""
    fs, jpath = _fs(spark, path)
    return fs.getFileStatus(jpath).getModificationTime() if fs.exists(jpath) else 0


def for_all_cores(rows: DataFrame) -> DataFrame:
    """``rows`` in no more partitions than there are cores.

    Spark doesn't put the small partitions of a micro-batch together by itself,
    so each would cost a task in every later step and a file in every output.
    """
    return rows.coalesce(rows.sparkSession.sparkContext.defaultParallelism)


@contextmanager
def one_for_each_core(spark: SparkSession, setting: str) -> Iterator[None]:
    """Set a number of tasks to the number of cores for a while."""
    before = spark.conf.get(setting)
    spark.conf.set(setting, str(spark.sparkContext.defaultParallelism))
    try:
        yield
    finally:
        spark.conf.set(setting, before)


def shared_listing(spark: SparkSession) -> AbstractContextManager[None]:
    """Look up the files of a batch in a task for each core; by default each file has a task of its own."""
    return one_for_each_core(spark, LISTING_TASKS)


def shared_state(spark: SparkSession) -> AbstractContextManager[None]:
    """Keep the state of streams that start here in a part for each core.

    Every batch opens and saves every part, however few rows it has for it. A
    stream that goes on from a checkpoint keeps the parts that it began with.
    """
    return one_for_each_core(spark, STATE_PARTS)


def run_until_caught_up(stream: DataFrame, handler: Callable[[DataFrame, int], None],
                        checkpoint: str, name: str | None = None) -> None:
    """Process every file present now, batch by batch, then stop.

    A later call with the same checkpoint resumes after the last committed
    batch, so stopping and restarting neither loses nor repeats files.
    """
    writer = stream.writeStream.foreachBatch(handler).option("checkpointLocation", checkpoint)
    if name:
        writer = writer.queryName(name)
    with shared_listing(stream.sparkSession):
        query = writer.trigger(availableNow=True).start()
        query.awaitTermination()
    if query.exception() is not None:
        raise RuntimeError(str(query.exception()))


class _ToldToStop(Exception):
    """Raised instead of starting a batch after the word to stop."""


def run_until_stopped(stream: DataFrame, handler: Callable[[DataFrame, int], None], checkpoint: str,
                      stop: Callable[[], bool], name: str | None = None, interval: str = "1 second") -> None:
    """Look for new files every ``interval`` and process them, until ``stop()`` says so.

    ``stop`` is asked about once a second. A batch that is under way is finished
    and recorded first; the next run with the same checkpoint goes on after it.
    """
    stopping = threading.Event()

    def unless_stopping(batch: DataFrame, batch_id: int) -> None:
        if stopping.is_set():
            raise _ToldToStop
        handler(batch, batch_id)

    writer = stream.writeStream.foreachBatch(unless_stopping).option("checkpointLocation", checkpoint)
    query = (writer.queryName(name) if name else writer).trigger(processingTime=interval).start()
    try:
        while not query.awaitTermination(1):
            if stop():
                stopping.set()
            # Between two triggers the last batch is recorded and no other can start its work.
            if stopping.is_set() and not query.status["isTriggerActive"]:
                query.stop()
    except StreamingQueryException as error:
        if not stopping.is_set() or _ToldToStop.__name__ not in str(error):
            raise
    finally:
        if query.isActive:
            query.stop()


def run_batches(stream: DataFrame, handler: Callable[[DataFrame, int], None], checkpoint: str, name: str | None = None,
                stop: Callable[[], bool] | None = None) -> None:
    """Run until all files are processed, or, with ``stop``, until it says so."""
    if stop is None:
        run_until_caught_up(stream, handler, checkpoint, name)
    else:
        with shared_listing(stream.sparkSession):
            run_until_stopped(stream, handler, checkpoint, stop, name)


def stop_mark(spark: SparkSession, work: str) -> Callable[[], bool]:
    """Tells a running job to stop once :func:`tell_to_stop` was called for the same ``work`` folder after now."""
    write_text_file(spark, f"{work}/started", "")
    started = changed_at(spark, f"{work}/started")
    return lambda: changed_at(spark, f"{work}/stop") >= started


def tell_to_stop(spark: SparkSession, work: str) -> None:
    """Stop the job that runs in ``work`` when its batch is finished."""
    write_text_file(spark, f"{work}/stop", "")
