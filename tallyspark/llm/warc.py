"""Web archives with revisit records.

``write_archive`` stores pages as WARC 1.1 records.  Pages with equal payloads
are stored once: the one with the smallest id is a ``response``, the others are
``revisit`` records, which hold headers only and refer to it.  ``read_archive``
parses records back, and ``resolve_revisits`` joins every revisit to the response
that it refers to.

Only headers (id, digest, length) are shuffled to find equal payloads.  Spark's
text writer ends every record with the two line breaks that WARC asks for, so
archives are written by executors to any storage that Spark can write.

A NULL html is an empty payload.  A NULL url is left out of the headers.  Rows
with a repeated page id are written as they are.  Rows without an id come after
all others when the smallest id is sought.
"""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyspark.llm.tables import stored

VERSION = "WARC/1.1"
REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
#: Bytes per archive file, about; archives are read file by file.
FILE_BYTES = 16 << 20
#: Bytes that no archive file passes, unless it holds a single record.
MOST_FILE_BYTES = 1 << 30
#: Pages up to each of these sizes share files; larger ones have a file each.
SIZES = (1 << 16, 1 << 20)
_CRLF = "\r\n"
_ID = "urn:page:"

RECORDS = (
    "record_id string, record_type string, url string, payload_digest string, "
    "refers_to string, payload binary"
)


def base32_sha1(payload: Column) -> Column:
    """The upper-case base32 SHA-1 of a string or binary column.

    Five hexadecimal digits are four digits to the base 32.
    """
    digest = F.sha1(payload.cast("binary"))
    digits = [
        F.lpad(F.conv(F.substring(digest, at, 5), 16, 32), 4, "0") for at in range(1, 41, 5)
    ]
    plain, coded = "0123456789ABCDEFGHIJKLMNOPQRSTUV", "ABCDEFGHIJKLMNOPQRSTUVWXYZ234567"
    return F.translate(F.concat(*digits), plain, coded)


def mark_revisits(pages: DataFrame, min_bytes: int = 0) -> DataFrame:
    """(page_id, payload_digest, refers_to) for every page id and digest whose
    payload also belongs to a smaller id; payloads under ``min_bytes`` never
    count as revisits."""
    headers = pages.select(
        "page_id",
        base32_sha1(F.coalesce("html", F.lit(""))).alias("payload_digest"),
        F.octet_length(F.coalesce("html", F.lit(""))).alias("payload_bytes"),
    ).where(F.col("payload_bytes") >= min_bytes)
    # NULL ids never win; one row per digest is left before the shuffle
    originals = headers.groupBy("payload_digest").agg(
        F.min("page_id").alias("refers_to"), F.count("*").alias("copies")
    )
    repeated = originals.where("copies > 1 AND refers_to IS NOT NULL").drop("copies")
    return (
        headers.join(repeated, "payload_digest")
        .where("page_id IS NULL OR page_id <> refers_to")
        .select("page_id", "payload_digest", "refers_to")
        .distinct()
    )


def _header(name: str, value: Column) -> Column:
    return F.concat(F.lit(f"{_CRLF}{name}: "), value)


def _reference(page_id: Column) -> Column:
    return F.concat(F.lit(f"<{_ID}"), F.coalesce(page_id.cast("string"), F.lit("")), F.lit(">"))


def write_archive(pages: DataFrame, path: str, min_bytes: int = 0) -> None:
    """Write all pages to a new folder of archive files."""
    # written first: Spark then knows its size and need not shuffle payloads to join a small one
    revisits = stored(mark_revisits(pages, min_bytes), "revisits").select(
        F.col("page_id").alias("id"), F.col("payload_digest").alias("digest"), "refers_to"
    )
    rows = pages.select("page_id", "url", F.coalesce("html", F.lit("")).alias("html"))
    size = F.octet_length("html") + F.coalesce(F.octet_length("url"), F.lit(0))
    kind = sum(((size > most).cast("int") for most in SIZES), F.lit(0))
    means = {r.kind: r.mean for r in rows.groupBy(kind.alias("kind")).agg(F.avg(size).alias("mean")).collect()}
    for at, (number, mean) in enumerate(sorted((means or {0: 0}).items())):
        most = min(FILE_BYTES / (mean + 500), MOST_FILE_BYTES / (SIZES[number] + 500)) if number < len(SIZES) else 1
        _write_records(rows.where(kind == number), revisits, path, max(1, int(most)), "append" if at else "error")


def _write_records(rows: DataFrame, revisits: DataFrame, path: str, most: int, mode: str) -> None:
    """Write pages as records, at most so many to a file."""
    marked = rows.withColumn("payload_digest", base32_sha1(F.col("html"))).join(
        revisits, F.expr("page_id <=> id AND payload_digest = digest"), "left"
    )
    revisit = F.col("refers_to").isNotNull()
    now = F.to_utc_timestamp(F.current_timestamp(), F.current_timezone())
    body = F.when(revisit, "").otherwise(F.col("html"))
    record = F.concat(
        F.lit(VERSION),
        _header("WARC-Type", F.when(revisit, "revisit").otherwise("response")),
        _header("WARC-Record-ID", _reference(F.col("page_id"))),
        _header("WARC-Date", F.date_format(now, "yyyy-MM-dd'T'HH:mm:ss'Z'")),
        # a line break in a url would end the header
        F.coalesce(_header("WARC-Target-URI", F.regexp_replace("url", r"[\r\n]", "")), F.lit("")),
        _header("WARC-Payload-Digest", F.concat(F.lit("sha1:"), F.col("payload_digest"))),
        F.when(
            revisit,
            F.concat(
                _header("WARC-Refers-To", _reference(F.col("refers_to"))),
                _header("WARC-Profile", F.lit(REVISIT_PROFILE)),
            ),
        ).otherwise(""),
        _header("Content-Type", F.lit("text/html; charset=utf-8")),
        _header("Content-Length", F.octet_length(body).cast("string")),
        F.lit(_CRLF * 2),
        body,
    )
    (
        marked.select(record.alias("value"))
        .write.option("lineSep", _CRLF * 2)
        .option("maxRecordsPerFile", most)
        .mode(mode)
        .text(path)
    )


def _bare(identifier: str | None) -> str | None:
    return identifier.strip("<>").removeprefix(_ID) or None if identifier else None


def parse_records(content: bytes) -> Iterator[tuple]:
    """The records of one archive file, cut by their stated lengths."""
    at = 0
    while (at := content.find(VERSION.encode(), at)) >= 0:
        end = content.index(b"\r\n\r\n", at)
        lines = content[at:end].decode().split(_CRLF)[1:]
        head = dict(line.split(": ", 1) for line in lines)
        at = end + 4 + int(head["Content-Length"])
        yield (
            _bare(head["WARC-Record-ID"]),
            head["WARC-Type"],
            head.get("WARC-Target-URI"),
            head["WARC-Payload-Digest"].removeprefix("sha1:"),
            _bare(head.get("WARC-Refers-To")),
            content[end + 4 : at],
        )


def _parse(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    names = [field.split()[0] for field in RECORDS.split(", ")]
    types = [pa.string()] * 5 + [pa.binary()]
    for batch in batches:
        for content in batch.column("content"):
            columns = list(zip(*parse_records(content.as_py()), strict=True))
            if columns:
                arrays = [pa.array(c, t) for c, t in zip(columns, types, strict=True)]
                yield pa.RecordBatch.from_arrays(arrays, names)


def read_archive(spark: SparkSession, path: str) -> DataFrame:
    """All records of a folder of archive files; see ``RECORDS``."""
    files = spark.read.format("binaryFile").load(path).select("content")
    return files.mapInArrow(_parse, RECORDS)


def resolve_revisits(records: DataFrame, *fields: Column) -> DataFrame:
    """Every record with the given fields of its payload's response: its own, or
    for a revisit those of the record that it refers to.  ``fields`` are computed
    from ``payload`` before the join, so whole payloads move only if asked for.
    A revisit whose response is missing gets NULLs."""
    wanted = F.struct(*fields)
    rows = records.withColumn("response", wanted).drop("payload")
    revisits = rows.where("record_type = 'revisit'").drop("response")
    # a repeated id has equal payload digests or is told apart by them
    originals = (
        rows.where("record_type = 'response'")
        .select(F.col("record_id").alias("id"), F.col("payload_digest").alias("digest"), "response")
        .dropDuplicates(["id", "digest"])
    )
    joined = revisits.join(
        originals, F.expr("refers_to = id AND payload_digest = digest"), "left"
    ).drop("id", "digest")
    responses = rows.where("record_type = 'response'")
    return responses.unionByName(joined).select("*", "response.*").drop("response")
