"""Web pages in WARC archives, written and read back as Spark jobs.

A record is text with a head and a block, and Spark's text writer puts the
two empty lines after it that the format asks for. Blocks above a given size
are cut into segments: the first keeps the record's type, the others are
continuation records that name it. Payloads are framed as chunked transfers.

Reading splits archives where a record starts, puts a block together again
that holds such a place itself, groups continuations by the record they
belong to, orders them by number, checks the total length and removes the
framing. Archives are compressed as a whole, so each is read from its start
by one task; the writer closes an archive after a given number of records.
"""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tagpulse.operators.joins import broadcast_if_small
from tagpulse.operators.posts import spread_for_cpu

VERSION = b"WARC/1.1\r\n"
COPY = "X-Copy"
RECORD_END = "\r\n\r\n"
SEGMENT_BYTES = 1 << 20
CHUNK_BYTES = 64 << 10
RECORDS_PER_ARCHIVE = 20_000
#: Payloads shorter than this are stored again rather than referred to.
LEAST_REVISIT = 1000
CAPTURED = "1970-01-01T00:00:00Z"

BLOCKS = ("record_id string, record_type string, uri string, refers_to string, payload_digest string, "
          "origin_id string, copy string, segment int, total_length bigint, block_length bigint, block binary")


def _cut(data: Column, size: int) -> Column:
    """Pieces of ``size`` bytes of a binary column; one empty piece if it is empty."""
    last = F.greatest(F.ceil(F.octet_length(data) / size) - 1, F.lit(0))
    return F.transform(F.sequence(F.lit(0).cast("bigint"), last.cast("bigint")),
                       lambda i: F.substring(data, (i * size + 1).cast("int"), F.lit(size)))


def _chunked(payload: Column) -> Column:
    """The payload with the framing of a chunked transfer."""
    chunk = lambda data: F.concat(F.lower(F.hex(F.octet_length(data))), F.lit("\r\n"), data.cast("string"), F.lit("\r\n"))
    framed = F.array_join(F.transform(_cut(payload, CHUNK_BYTES), chunk), "")
    return F.concat(F.when(F.octet_length(payload) > 0, framed).otherwise(""), F.lit("0\r\n\r\n"))


def _headers(*pairs: tuple[str, Column]) -> Column:
    """Header lines; one whose value is null is left out, and a value never breaks its line."""
    lines = [F.coalesce(F.concat(F.lit(f"{name}: "), F.regexp_replace(value.cast("string"), r"[\r\n]", " "), F.lit("\r\n")), F.lit(""))
             for name, value in pairs]
    return F.concat(*lines)


def record_name(page_id: Column) -> Column:
    return F.concat(F.lit("<urn:page:"), F.coalesce(page_id.cast("string"), F.lit("")), F.lit(">"))


def _with_digests(pages: DataFrame) -> DataFrame:
    return pages.withColumn("digest", F.sha1("payload")).withColumn("n_bytes", F.octet_length("payload").cast("bigint"))


def long_payloads(pages: DataFrame) -> DataFrame:
    """``page_id``, ``digest`` and ``n_bytes`` of the pages whose payload is long enough to be referred to."""
    return _with_digests(pages).filter(F.col("n_bytes") >= LEAST_REVISIT).select("page_id", "digest", "n_bytes")


def with_revisits(pages: DataFrame, long: DataFrame) -> DataFrame:
    """``pages`` with ``digest``, ``n_bytes`` and ``refers_to``; ``long`` are their :func:`long_payloads`.

    Of pages with one payload of at least ``LEAST_REVISIT`` bytes, the one
    with the largest id is the response, and the others refer to it.
    """
    kept = long.groupBy("digest", "n_bytes").agg(F.max("page_id").alias("refers_to"), F.count(F.lit(1)).alias("n")).filter("n > 1")
    revisits = long.join(broadcast_if_small(kept), ["digest", "n_bytes"]).filter("page_id < refers_to").select("page_id", "digest", "refers_to").distinct()
    return _with_digests(pages).join(broadcast_if_small(revisits), ["page_id", "digest"], "left")


def write_archives(pages: DataFrame, path: str, captured: str = CAPTURED, segment_bytes: int = SEGMENT_BYTES) -> None:
    """Write ``pages`` (``page_id``, ``url``, ``payload`` binary) to new archives in folder ``path``.

    A null payload counts as empty. Repeated rows are written like others.
    Payloads are read once for their digests and once to be written, by all
    cores even if the pages come in a few large pieces.
    """
    pages = pages.select("page_id", "url", F.coalesce("payload", F.lit(b"")).alias("payload"))
    long = long_payloads(pages).persist()
    rows = with_revisits(spread_for_cpu(pages), long)
    revisit = F.col("refers_to").isNotNull()
    http = _headers(("Content-Type", F.lit("text/html; charset=utf-8")),
                    ("Content-Length", F.when(revisit, F.col("n_bytes"))), ("Transfer-Encoding", F.when(~revisit, F.lit("chunked"))))
    block = F.concat(F.lit("HTTP/1.1 200 OK\r\n"), http, F.lit("\r\n"), F.when(revisit, "").otherwise(_chunked(F.col("payload"))))
    cut = rows.select("page_id", "url", "digest", "refers_to", block.cast("binary").alias("block")) \
        .select(F.monotonically_increasing_id().alias("row"), "page_id", "url", "digest", "refers_to", F.octet_length("block").alias("total"), _cut(F.col("block"), segment_bytes).alias("cut"))
    parts = cut.select("row", "page_id", "url", "digest", "refers_to", "total", F.size("cut").alias("parts"), F.posexplode("cut").alias("number", "block"))
    first, several = F.col("number") == 0, F.col("parts") > 1
    name = record_name(F.col("page_id"))
    head = _headers(
        ("WARC-Type", F.when(~first, "continuation").when(revisit, "revisit").otherwise("response")),
        ("WARC-Record-ID", F.when(first, name).otherwise(F.concat(F.expr("'<urn:segment:'"), "number", F.lit(":"), F.coalesce(F.col("page_id").cast("string"), F.lit("")), F.lit(">")))),
        ("WARC-Date", F.lit(captured)), ("WARC-Target-URI", F.when(first, F.col("url"))),
        ("WARC-Payload-Digest", F.when(first, F.concat(F.lit("sha1:"), "digest"))),
        ("WARC-Profile", F.when(first & revisit, "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest")),
        ("WARC-Refers-To", F.when(first & revisit, record_name(F.col("refers_to")))),
        # Rows may share an id; this field of our own keeps their segments apart.
        (COPY, F.when(several, F.col("row"))), ("WARC-Segment-Origin-ID", F.when(~first, name)), ("WARC-Segment-Number", F.when(several, F.col("number") + 1)),
        ("WARC-Segment-Total-Length", F.when(several & (F.col("number") == F.col("parts") - 1), F.col("total"))),
        ("Content-Type", F.when(first, "application/http; msgtype=response")), ("Content-Length", F.octet_length("block")))
    parts.select(F.concat(F.lit(VERSION.decode()), head, F.lit("\r\n"), F.col("block").cast("string")).alias("value")).write \
        .option("lineSep", RECORD_END).option("compression", "gzip").option("zlib.compress.level", "BEST_SPEED") \
        .option("maxRecordsPerFile", RECORDS_PER_ARCHIVE).text(path)
    long.unpersist()


def _parsed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Records from archive text that was split at each start of a record."""
    schema = pa.schema([(name, {"string": pa.string(), "int": pa.int32(), "bigint": pa.int64(), "binary": pa.binary()}[kind])
                        for name, kind in (x.split() for x in BLOCKS.split(", "))])
    rows: list[tuple] = []
    held, wanted = b"", 0

    def record(data: bytes) -> tuple:
        head, _, block = data.partition(b"\r\n\r\n")
        fields = dict(line.split(": ", 1) for line in head.decode("utf-8", "replace").split("\r\n") if ": " in line)
        fields = {name.lower(): value for name, value in fields.items()}
        number = lambda name: int(fields[name]) if fields.get(name, "").isdigit() else None
        length = number("content-length") or 0
        return (fields.get("warc-record-id"), fields.get("warc-type"), fields.get("warc-target-uri"), fields.get("warc-refers-to"),
                fields.get("warc-payload-digest"), fields.get("warc-segment-origin-id"), fields.get(COPY.lower()), number("warc-segment-number"),
                number("warc-segment-total-length"), length, block[:length])

    def parts() -> Iterator[tuple[str | None, bytes]]:
        for batch in batches:
            yield from zip(batch["archive"].to_pylist(), (value.as_py() for value in batch["value"]))
            yield "", b""  # all of the batch is read
        yield None, b""

    archive = None
    for name, data in parts():
        if name == "":
            yield pa.RecordBatch.from_arrays([pa.array(list(x), f.type) for x, f in zip(zip(*rows), schema)] if rows else
                                             [pa.array([], f.type) for f in schema], schema=schema)
            rows = []
            continue
        if name == archive and held:
            held += VERSION + data  # the block goes on
        else:
            if held:
                rows.append(record(held))  # the archive before ended early
            held, wanted = data, 0
        archive = name
        if held and not wanted:
            begin = held.find(b"\r\n\r\n") + 4
            at = held.lower().rfind(b"\r\ncontent-length:", 0, begin)
            wanted = begin + int(held[at + 17: held.index(b"\r\n", at + 2)]) if at >= 0 else 1
        if held and len(held) >= wanted:
            rows.append(record(held))
            held, wanted = b"", 0
    if rows:
        yield pa.RecordBatch.from_arrays([pa.array(list(x), f.type) for x, f in zip(zip(*rows), schema)], schema=schema)


def read_blocks(spark: SparkSession, path: str) -> DataFrame:
    """Every record of the archives in folder ``path`` as it stands there."""
    text = spark.read.option("lineSep", VERSION.decode()).text(path)
    return text.select(F.col("_metadata.file_name").alias("archive"), F.col("value").cast("binary").alias("value")).mapInArrow(_parsed, BLOCKS)


def reassembled(blocks: DataFrame) -> DataFrame:
    """One row per record with its whole ``block``, and whether it is ``complete``.

    Only segmented records are shuffled. A repeated segment counts once; a
    record with a missing segment or another total length than stated, and a
    single block shorter than stated, is not complete.
    """
    common = ["record_id", "record_type", "uri", "refers_to", "payload_digest"]
    whole = blocks.filter("segment IS NULL").select(
        *common, "block", (F.octet_length("block") == F.col("block_length")).alias("complete"))
    own = F.col("record_type") != "continuation"
    segments = blocks.filter("segment IS NOT NULL").withColumn("origin", F.when(own, F.col("record_id")).otherwise(F.col("origin_id")))
    grouped = segments.groupBy("origin", "copy").agg(
        *(F.max(F.when(own, F.col(c))).alias(c) for c in common), F.max("total_length").alias("total"),
        F.array_sort(F.array_distinct(F.collect_list(F.struct("segment", "block")))).alias("parts"))
    numbers = F.transform("parts", lambda x: x["segment"])
    block = F.array_join(F.transform("parts", lambda x: x["block"].cast("string")), "").cast("binary")
    joined = grouped.filter("record_id IS NOT NULL").select(*common, block.alias("block"), "total", numbers.alias("numbers"))
    in_order = F.col("numbers") == F.sequence(F.lit(1), F.size("numbers"))
    return whole.unionByName(joined.select(*common, "block", F.coalesce(
        in_order & (F.octet_length("block") == F.col("total")), F.lit(False)).alias("complete")))


def _payloads(blocks: pa.Array) -> pa.Array:
    out = []
    for value in blocks:
        head, _, body = (value.as_py() or b"").partition(b"\r\n\r\n")
        if b"transfer-encoding: chunked" in head.lower():
            parts, at = [], 0
            while True:
                end = body.find(b"\r\n", at)
                try:
                    size = int(body[at:end].split(b";")[0], 16) if end >= 0 else 0
                except ValueError:
                    size = 0
                if not size:
                    break
                parts.append(body[end + 2: end + 2 + size])
                at = end + 4 + size
            body = b"".join(parts)
        out.append(body)
    return pa.array(out, pa.binary())


def payload(block: str) -> Column:
    """Column of the payloads of HTTP responses, without the framing of a chunked transfer."""
    return F.arrow_udf(_payloads, "binary")(block)


def read_pages(spark: SparkSession, path: str) -> DataFrame:
    """``record_id``, ``record_type``, ``uri``, ``refers_to``, ``payload_bytes``, ``payload_digest``, ``complete`` and ``payload``.

    A revisit has no payload of its own; its size and digest are those that
    its record states for the page it refers to.
    """
    rows = reassembled(read_blocks(spark, path)).withColumn("payload", payload("block"))
    revisit = F.col("record_type") == "revisit"
    stated = F.regexp_extract(F.col("block").cast("string"), r"(?i)\ncontent-length: (\d+)", 1)
    return rows.select(
        "record_id", "record_type", "uri", "refers_to",
        F.when(revisit, stated.try_cast("bigint")).otherwise(F.octet_length("payload")).cast("bigint").alias("payload_bytes"),
        F.when(revisit, F.regexp_replace("payload_digest", "^sha1:", "")).otherwise(F.sha1("payload")).alias("payload_digest"),
        "complete", F.when(~revisit, F.col("payload")).alias("payload"))
