"""WARC I/O: a writer that deduplicates payloads, and a reader that splits files by byte range."""

import re
import uuid
from collections.abc import Iterator
from datetime import UTC, datetime
from functools import partial

import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from feverline.llm.arrays import split_batches_by_size
from feverline.llm.frames import text_bytes, with_group_totals
from feverline.llm.storage import stage
from feverline.llm.warc_format import (
    WarcReader,
    WarcRecord,
    format_record,
    split_message,
)
from feverline.sources import files
from feverline.sources.task_files import create_file, open_file

_REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
_BATCH_BYTES = 4 << 20
_RANGES_PER_TASK = 32

_RECORD_TYPES = {
    "file": "string",
    "offset": "long",
    "record_type": "string",
    "record_id": "string",
    "date": "string",
    "url": "string",
    "page_id": "long",
    "refers_to_record": "string",
    "refers_to_page": "long",
    "payload_digest": "string",
    "payload_bytes": "long",
    "payload": "binary",
}
_RECORD_SCHEMA = pa.schema(
    {name: dtype.replace("long", "int64") for name, dtype in _RECORD_TYPES.items()}
)


def write_warc(
    pages: DataFrame,
    folder: str,
    min_revisit_bytes: int = 100,
    captured: datetime | None = None,
    level: int = 4,
) -> DataFrame:
    """Write ``page_id``, ``url`` and ``html`` as WARC files in an empty folder. Returns ``file`` and ``records``.

    Identical payloads of at least ``min_revisit_bytes`` are deduplicated: the page with the smallest id is written as a
    response record and the others as revisit records. Ids are stored in the extension headers ``Page-ID`` and
    ``Refers-To-Page-ID``. Records are timestamped with ``captured``, which defaults to now.

    Every row produces a record. Null html becomes an empty payload, and a null url or id omits that header. Rows tied
    for the smallest id are all responses; a duplicate with a null id is a response only if no row with that payload
    has an id. Other columns are ignored, and an empty DataFrame produces no files.
    """
    folder = files.make_empty_folder(pages.sparkSession, folder)
    df = pages.select(
        F.col("page_id").cast("long"),
        F.col("url").cast("string"),
        text_bytes("html").alias("payload"),
    )
    df = df.withColumn("digest", F.sha2("payload", 256))
    first_page = F.min(F.when(F.col("page_id").isNotNull(), F.struct("page_id", "url")))
    df = with_group_totals(df, "digest", ["page_id", "url"], first=first_page)

    is_revisit = (F.length("payload") >= min_revisit_bytes) & ~F.col(
        "page_id"
    ).eqNullSafe(F.col("first.page_id"))
    records = df.withColumn("original", F.when(is_revisit, F.col("first"))).drop(
        "first"
    )
    date = (
        (captured or datetime.now(UTC)).astimezone(UTC).strftime("%Y-%m-%dT%H:%M:%SZ")
    )
    write_partition = partial(_write_archive, folder=folder, date=date, level=level)
    return stage(
        records.mapInArrow(write_partition, "file string, records long"), "archives"
    )


def read_warc(spark: SparkSession, path: str, split_bytes: int = 4 << 20) -> DataFrame:
    """Read all records from the ``.warc.gz`` files at a path or glob, in splits of ``split_bytes``, without an index.

    Columns follow ``_RECORD_TYPES`` and are null where a header is missing. The ``payload`` of an HTTP message is its
    raw body. A revisit record has no payload, but reports the size and digest of the original.
    The query fails if a file is corrupt or is not compressed record by record.
    """
    if split_bytes < 1:
        raise ValueError("split_bytes must be at least 1")
    files_df = (
        spark.read.format("binaryFile")
        .load(str(path), pathGlobFilter="*.warc.gz")
        .filter(F.col("length") > 0)
    )
    split_offsets = F.sequence(F.lit(0), F.col("length") - 1, F.lit(split_bytes))
    splits_df = files_df.select("path", F.explode(split_offsets).alias("begin"))
    n_partitions = max(
        spark.sparkContext.defaultParallelism, splits_df.count() // _RANGES_PER_TASK
    )
    schema = ", ".join(f"{name} {dtype}" for name, dtype in _RECORD_TYPES.items())
    return splits_df.repartition(n_partitions).mapInArrow(
        partial(_read_ranges, split_bytes=split_bytes), schema
    )


def _write_archive(
    batches: Iterator[pa.RecordBatch], folder: str, date: str, level: int
) -> Iterator[pa.RecordBatch]:
    pages = (
        page
        for batch in split_batches_by_size(batches, "payload", _BATCH_BYTES)
        for page in batch.to_pylist()
    )
    gzip_members = (
        format_record(*_build_page_record(page, date), level) for page in pages
    )
    if first_member := next(gzip_members, None):
        path = f"{folder}/part-{TaskContext.get().partitionId():08d}.warc.gz"
        count = 1
        with create_file(path) as stream:
            stream.write(first_member)
            for count, member in enumerate(gzip_members, 2):
                stream.write(member)
        yield pa.record_batch({"file": [path], "records": [count]})


def _build_page_record(page: dict, date: str) -> tuple[dict, bytes]:
    """Build the WARC headers and content block for a page."""

    def make_record_id(target_page: dict) -> str:
        name = f"{target_page['page_id']} {page['digest']} {target_page['url']}"
        return f"<{uuid.uuid5(uuid.NAMESPACE_URL, name).urn}>"

    original = page["original"]
    headers = {
        "WARC-Type": "revisit" if original else "response",
        "WARC-Record-ID": make_record_id(page),
        "WARC-Date": date,
        "WARC-Target-URI": page["url"],
        "WARC-Payload-Digest": f"sha256:{page['digest']}",
        "Content-Type": "application/http;msgtype=response",
        "Page-ID": page["page_id"],
    }
    http_headers = b"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: %d\r\n\r\n"
    http_headers %= len(page["payload"])
    if not original:
        return headers, http_headers + page["payload"]
    revisit_headers = {
        "WARC-Profile": _REVISIT_PROFILE,
        "WARC-Refers-To": make_record_id(original),
        "WARC-Refers-To-Target-URI": original["url"],
        "WARC-Refers-To-Date": date,
        "Refers-To-Page-ID": original["page_id"],
    }
    return headers | revisit_headers, http_headers


def _read_ranges(
    batches: Iterator[pa.RecordBatch], split_bytes: int
) -> Iterator[pa.RecordBatch]:
    rows, buffered_bytes = [], 0
    for split in (split for batch in batches for split in batch.to_pylist()):
        with open_file(split["path"]) as file:
            for record in WarcReader(file, split["path"]).records(
                split["begin"], split["begin"] + split_bytes
            ):
                rows.append(_record_to_row(record, split["path"]))
                buffered_bytes += len(record.block) + record.end - record.offset
                if buffered_bytes >= _BATCH_BYTES:
                    yield pa.RecordBatch.from_pylist(rows, _RECORD_SCHEMA)
                    rows, buffered_bytes = [], 0
    yield pa.RecordBatch.from_pylist(rows, _RECORD_SCHEMA)


def _record_to_row(record: WarcRecord, path: str) -> dict:
    headers = record.headers
    is_http = headers.get("content-type", "").startswith("application/http")
    is_revisit = headers["warc-type"] == "revisit"
    http_headers, payload = (
        split_message(record.block) if is_http else ({}, record.block)
    )
    return {
        "file": path,
        "offset": record.offset,
        "record_type": headers["warc-type"],
        "record_id": headers.get("warc-record-id"),
        "date": headers.get("warc-date"),
        "url": headers.get("warc-target-uri"),
        "page_id": _parse_int64(headers.get("page-id")),
        "refers_to_record": headers.get("warc-refers-to"),
        "refers_to_page": _parse_int64(headers.get("refers-to-page-id")),
        "payload_digest": headers.get("warc-payload-digest"),
        "payload_bytes": (
            _parse_int64(http_headers.get("content-length"))
            if is_revisit
            else len(payload)
        ),
        "payload": None if is_revisit else payload,
    }


def _parse_int64(value: str | None) -> int | None:
    """Parse a header value as a 64-bit integer, or return None if it is missing or invalid."""
    return (
        int(value)
        if value
        and re.fullmatch(r"-?[0-9]{1,19}", value)
        and -(2**63) <= int(value) < 2**63
        else None
    )
