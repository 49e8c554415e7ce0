"""Read and write ``.warc.zst`` web archives, streaming records within each task."""

from __future__ import annotations

import hashlib
import io
import string
import uuid
from collections.abc import Callable, Iterator
from datetime import datetime
from itertools import chain
from urllib.parse import quote

import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, length, pmod, sha1, when, xxhash64
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from doorstep import files
from doorstep.functions.times import as_utc
from doorstep.llm.arrays import CHUNK_BYTES, split_batches
from doorstep.llm.frames import coalesce_to_empty
from doorstep.llm.warc_format import (
    MAX_RECORD_BYTES,
    Record,
    WarcError,
    format_head,
    format_record,
    parse_head,
    read_records,
    sha1_hex,
    sha1_label,
    write_records,
)
from doorstep.session import get_shuffle_partitions
from doorstep.task_files import create_file, distribute_files, open_file

RECORD_SCHEMA = """
    archive string, offset long, stored_bytes long, record_type string, record_id string,
    url string, headers map<string, string>, payload binary, payload_bytes long,
    payload_digest string, error string"""
_REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"


def read_archives(
    spark: SparkSession,
    path: str,
    strict: bool = True,
    max_record_bytes: int = MAX_RECORD_BYTES,
) -> DataFrame:
    """Read a folder of ``.warc.zst`` files into one ``RECORD_SCHEMA`` row per record.

    Files are distributed across tasks, and each task reads one record at a time. Frame checksums,
    versions, mandatory headers, lengths and digests are all validated. An invalid record raises an
    error if ``strict``; otherwise it yields a row with only its location and ``error``, and reading
    continues.

    ``payload`` is the body for HTTP messages and the whole block otherwise. Revisit records have no
    payload, but report the size and hex SHA-1 of the original. The result is empty if there are no
    files.
    """
    schema = to_arrow_schema(StructType.fromDDL(RECORD_SCHEMA))

    def read_archive_rows(archive: str) -> Iterator[dict]:
        with io.BufferedReader(open_file(archive), CHUNK_BYTES) as stream:
            for record in read_records(stream, max_record_bytes):
                location = {
                    "offset": record.offset,
                    "stored_bytes": record.stored_bytes,
                }
                row = {"archive": archive, **location, **_extract_record_fields(record)}
                if strict and "error" in row:
                    raise WarcError(
                        f"{archive} at byte {record.offset}: {row['error']}"
                    )
                yield row

    def read_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        archives = chain.from_iterable(batch["path"].to_pylist() for batch in batches)
        rows = chain.from_iterable(map(read_archive_rows, archives))
        for group in _batch_by_size(
            rows, lambda row: 1000 + len(row.get("payload") or b""), CHUNK_BYTES
        ):
            yield pa.RecordBatch.from_pylist(list(group), schema)

    archives = distribute_files(spark, files.escape_glob(path), "*.warc.zst")
    return archives.mapInArrow(read_partition, RECORD_SCHEMA)


def write_archives(
    pages: DataFrame,
    path: str,
    captured_at: datetime,
    min_revisit_bytes: int = 1000,
    archive_bytes: int = 256 << 20,
) -> None:
    """Write one record per page (``page_id``, ``url``, ``html``) to a new folder.

    Identical payloads of at least ``min_revisit_bytes`` are deduplicated: the page with the largest
    id is written as a response and the others as revisits of it. Ids are stored in the ``Page-Id``
    and ``Refers-To-Page-Id`` headers. Each file holds about ``archive_bytes`` before compression.
    The ``_manifest`` Parquet table is written last and lists the files. A naive ``captured_at`` is
    interpreted as UTC.

    Null html becomes an empty payload, and a null or empty url becomes ``about:blank``. A null id
    sorts lowest and its header is omitted. Duplicate rows produce duplicate records. Other columns
    are ignored.
    """
    folder = files.require_empty_folder(pages.sparkSession, path)
    date = f"{as_utc(captured_at):%Y-%m-%dT%H:%M:%SZ}"

    def write_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = chain.from_iterable(
            chunk.to_pylist() for chunk in split_batches(batches, "payload")
        )
        records = (_format_page_record(row, date) for row in rows)
        for file_index, group in enumerate(_batch_by_size(records, len, archive_bytes)):
            file_name = (
                f"part-{TaskContext.get().partitionId():05}-{file_index:03}.warc.zst"
            )
            with create_file(f"{folder}/{file_name}") as stream:
                n_records = write_records(stream, group)
            yield pa.record_batch({"archive": [file_name], "n_records": [n_records]})

    linked = _with_original_ids(pages, min_revisit_bytes)
    # Sort deterministically so that a retried task writes identical files.
    ordered = linked.sortWithinPartitions("page_id", "digest", "url")
    ordered.mapInArrow(write_partition, "archive string, n_records long").write.parquet(
        f"{folder}/_manifest"
    )


def _with_original_ids(pages: DataFrame, min_revisit_bytes: int) -> DataFrame:
    """Add the ``original`` page id to each revisit, salting to avoid skew from duplicates."""
    payload = coalesce_to_empty("html").cast("binary")
    content_keys = ["digest", "second_digest"]
    hashed_pages = pages.select(
        col("page_id").alias("page_id"),
        col("url").alias("url"),
        payload.alias("payload"),
        sha1(payload).alias("digest"),
        # A second hash guards against crafted SHA-1 collisions.
        xxhash64(payload).alias("second_digest"),
        pmod(
            F.hash("page_id", "url"), get_shuffle_partitions(pages.sparkSession)
        ).alias("salt"),
    )
    original_ids = (
        hashed_pages.groupBy(*content_keys, "salt")
        .agg(F.max("page_id").alias("original"))
        .withColumn(
            "original", F.max("original").over(Window.partitionBy(*content_keys))
        )
    )
    is_duplicate = ~col("page_id").eqNullSafe(col("original"))
    original = when(
        is_duplicate & (length("payload") >= min_revisit_bytes), col("original")
    )
    return hashed_pages.join(original_ids, [*content_keys, "salt"]).withColumn(
        "original", original
    )


def _format_page_record(page: dict, date: str) -> bytes:
    def make_record_id(page_id: int | None) -> str:
        name = f"{page_id} {page['digest']}"
        return f"<{uuid.uuid5(uuid.NAMESPACE_URL, name).urn}>"

    http_headers = {
        "Content-Type": "text/html; charset=utf-8",
        "Content-Length": len(page["payload"]),
    }
    block = format_head("HTTP/1.1 200 OK", http_headers)
    headers = {
        "WARC-Type": "response",
        "WARC-Record-ID": make_record_id(page["page_id"]),
        "WARC-Date": date,
        "WARC-Target-URI": quote(page["url"] or "about:blank", safe=string.punctuation),
        "WARC-Payload-Digest": sha1_label(page["digest"]),
        "Content-Type": "application/http; msgtype=response",
        "Page-Id": page["page_id"],
    }
    if page["original"] is None:
        return format_record(headers, block + page["payload"])
    revisit_headers = {
        "WARC-Type": "revisit",
        "WARC-Profile": _REVISIT_PROFILE,
        "WARC-Refers-To": make_record_id(page["original"]),
        "Refers-To-Page-Id": page["original"],
    }
    return format_record(headers | revisit_headers, block)


def _extract_record_fields(record: Record) -> dict:
    if record.error:
        return {"error": record.error}
    headers = record.headers
    try:
        payload, size, digest = _payload(headers, record.block)
    except WarcError as error:
        return {"error": str(error)}
    return {
        "record_type": headers["warc-type"],
        "record_id": headers["warc-record-id"],
        "url": headers.get("warc-target-uri"),
        "headers": headers,
        "payload": payload,
        "payload_bytes": size,
        "payload_digest": digest,
    }


def _payload(
    headers: dict[str, str], block: bytes
) -> tuple[bytes | None, int | None, str | None]:
    expected_digest = sha1_hex(headers.get("warc-payload-digest"))
    http_headers = {}
    if block and headers.get("content-type", "").startswith("application/http"):
        _, http_headers, block = parse_head(block)
    if headers["warc-type"] == "revisit":
        size = http_headers.get("content-length", "")
        return None, int(size) if size.isdecimal() else None, expected_digest
    digest = hashlib.sha1(block).hexdigest()
    if (
        expected_digest
        and expected_digest != digest
        and "warc-truncated" not in headers
    ):
        raise WarcError("the payload does not match its digest")
    return block, len(block), digest


def _batch_by_size(
    items: Iterator, size_fn: Callable[..., int], target_size: int
) -> Iterator[Iterator]:
    """Split an iterator into lazy batches that each end once they reach ``target_size``.

    Each batch must be fully consumed before requesting the next.
    """

    def iter_batch(first_item) -> Iterator:
        size = 0
        for item in chain([first_item], items):
            yield item
            if (size := size + size_fn(item)) >= target_size:
                return

    return map(iter_batch, items)
