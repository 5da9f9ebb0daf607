"""WARC sink and source: write pages to deduplicated `.warc.gz` files, and read any `.warc.gz` files into rows."""

from __future__ import annotations

import re
import uuid
from collections.abc import Iterator
from datetime import UTC, datetime
from functools import partial
from itertools import chain
from urllib.parse import quote

import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from tallyhouse.llm import files
from tallyhouse.llm.batches import SLICE_BYTES, Batches, map_batches, slice_batches
from tallyhouse.llm.expressions import text_or_empty
from tallyhouse.llm.frames import deduplicate_by_id
from tallyhouse.llm.warc_format import (
    Record,
    encode_gzip_member,
    labelled_digest,
    read_records,
)
from tallyhouse.sources.filesystem import qualify_path
from tallyhouse.sources.scratch import materialize_lookup, materialize

REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
PAGE_ID_HEADER = "Page-ID"

_HEADER_COLUMNS = {
    "record_type": "warc-type",
    "record_id": "warc-record-id",
    "refers_to_record": "warc-refers-to",
    "url": "warc-target-uri",
    "date": "warc-date",
    "stated_digest": "warc-payload-digest",
    "page_id": PAGE_ID_HEADER.lower(),
}
_RECORD_SCHEMA = pa.schema(
    {"path": pa.string(), "offset": pa.int64(), "length": pa.int64()}
    | dict.fromkeys(_HEADER_COLUMNS, pa.string())
    | {"payload": pa.binary(), "error": pa.string()}
)
_UNSAFE_IN_HEADER = re.compile(r"[\x00-\x20\x7f]")


def write_archives(
    pages: DataFrame,
    folder: str,
    captured_at: datetime,
    min_revisit_bytes: int = 1000,
    max_file_bytes: int = 1 << 30,
) -> DataFrame:
    """Write one WARC record per page (`page_id`, `url`, `html`) to a new folder and return the file manifest.

    Identical payloads of at least `min_revisit_bytes` are deduplicated: the page with the highest ID is written as a
    response record and the rest as revisit records that refer to it. A null `html` becomes an empty payload, and a
    null or empty `url` becomes `urn:page:ID`. Rows with a null ID are dropped, duplicate IDs are written once, and
    other columns are ignored. Empty input produces no archive files.
    """
    pages = deduplicate_by_id(pages.select("page_id", "url", "html"), "page_id")
    payloads = pages.select(
        "page_id", "url", text_or_empty("html").cast("binary").alias("payload")
    )
    with_revisits = payloads.join(
        materialize_lookup(_find_revisits(payloads, min_revisit_bytes), "revisits"),
        "page_id",
        "left",
    )
    folder = qualify_path(pages.sparkSession, folder)
    date = captured_at.astimezone(UTC).strftime("%Y-%m-%dT%H:%M:%SZ")
    write = partial(
        _write_partition, folder=folder, date=date, max_file_bytes=max_file_bytes
    )
    return files.commit_manifest(
        map_batches(with_revisits, write, "file string, bytes long"), folder
    )


def list_archives(spark: SparkSession, path: str) -> DataFrame:
    """List the `path` and `bytes` of all `.warc.gz` files under a folder or glob, including those from other tools."""
    archives = spark.read.load(
        path, format="binaryFile", pathGlobFilter="*.warc.gz", recursiveFileLookup=True
    )
    return archives.select("path", F.col("length").alias("bytes"))


def read_archives(archives: DataFrame) -> DataFrame:
    """Read the listed files (`path`, `bytes`) into one row per record, with its location, main headers and `payload`.

    Each file is streamed by a single task. Lengths and digests are validated; an invalid record has `error` set and
    does not abort the read. Empty files and an empty file list produce no rows.
    """
    paths = files.repartition_by_size(archives.select("path", "bytes"))
    records = map_batches(paths, _read_files, from_arrow_schema(_RECORD_SCHEMA))
    return records.withColumn("page_id", F.col("page_id").try_cast("long"))


def build_capture_index(records: DataFrame) -> DataFrame:
    """Return one row per response, revisit or corrupt record. Revisits get the size and SHA-1 of the original payload.

    `refers_to` is the page ID of the response that a revisit references. If that response is missing, is corrupt or
    has a different digest, the revisit has `error` set.
    """
    is_revisit = F.col("record_type") == "revisit"
    captures = records.where(
        F.col("record_type").isin("response", "revisit") | F.col("error").isNotNull()
    )
    size = F.length("payload").cast("long")
    digest = F.sha1("payload")
    content = F.struct(size.alias("payload_bytes"), digest.alias("payload_digest"))
    captures = materialize(
        captures.withColumn("content", content).drop("payload"), "captures"
    )

    originals = captures.where(~is_revisit & F.col("error").isNull()).select(
        F.col("record_id").alias("refers_to_record"),
        "stated_digest",
        F.col("page_id").alias("refers_to"),
        "content",
    )
    revisits = captures.where(is_revisit).drop("content")
    resolved = revisits.join(
        originals.distinct(), ["refers_to_record", "stated_digest"], "left"
    )
    unresolved_error = F.when(
        F.col("content").isNull(), "the revisited response was not found"
    )
    resolved = resolved.withColumn("error", F.coalesce("error", unresolved_error))
    index = resolved.unionByName(
        captures.where(~is_revisit.eqNullSafe(True)), allowMissingColumns=True
    )
    return index.select(
        "page_id",
        "content.*",
        "record_type",
        "refers_to",
        "url",
        "error",
        "path",
        "offset",
        "length",
    )


def _find_revisits(payloads: DataFrame, min_bytes: int) -> DataFrame:
    """Return `page_id` and `refers_to` for duplicate pages. Grouping only digests keeps heavily duplicated payloads cheap."""
    digests = payloads.where(F.length("payload") >= min_bytes).select(
        "page_id", F.sha2("payload", 256).alias("digest")
    )
    digests = materialize(digests, "payload-digests")
    groups = digests.groupBy("digest").agg(
        F.max("page_id").alias("refers_to"), F.count("*").alias("copies")
    )
    duplicates = digests.join(
        materialize_lookup(groups.where(F.col("copies") > 1), "repeated-payloads"),
        "digest",
    )
    return duplicates.where(F.col("page_id") != F.col("refers_to")).select(
        "page_id", "refers_to"
    )


def _write_partition(
    batches: Batches, folder: str, date: str, max_file_bytes: int
) -> Batches:
    members = (
        _build_gzip_member(date, **page)
        for batch in slice_batches(batches, "payload")
        for page in batch.to_pylist()
    )
    for file_index, first_member in enumerate(members):
        stem = f"part-{TaskContext.get().partitionId():05d}-{file_index:04d}"
        name, size = files.write_file(
            folder,
            stem,
            ".warc.gz",
            _take_up_to_bytes(chain([first_member], members), max_file_bytes),
        )
        yield pa.record_batch({"file": [name], "bytes": [size]})


def _take_up_to_bytes(members: Iterator[bytes], max_bytes: int) -> Iterator[bytes]:
    """Yield members until their total size reaches or exceeds `max_bytes`, leaving the rest in the iterator."""
    for member in members:
        yield member
        max_bytes -= len(member)
        if max_bytes <= 0:
            return


def _build_gzip_member(
    date: str, page_id: int, url: str | None, payload: bytes, refers_to: int | None
) -> bytes:
    digest = labelled_digest(payload)

    def make_record_id(target_page_id: int) -> str:
        return f"<{uuid.uuid5(uuid.NAMESPACE_URL, f'urn:page:{target_page_id}:{date}:{digest}').urn}>"

    headers = {
        "WARC-Type": "response" if refers_to is None else "revisit",
        "WARC-Record-ID": make_record_id(page_id),
        "WARC-Date": date,
        "WARC-Target-URI": _UNSAFE_IN_HEADER.sub(
            lambda match: quote(match[0]), url or f"urn:page:{page_id}"
        ),
        "WARC-Payload-Digest": digest,
        PAGE_ID_HEADER: str(page_id),
        "Content-Type": "application/http; msgtype=response",
    }
    http_header = (
        b"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: %d\r\n\r\n"
        % len(payload)
    )
    if refers_to is None:
        return encode_gzip_member(headers, http_header + payload)
    return encode_gzip_member(
        headers
        | {
            "WARC-Profile": REVISIT_PROFILE,
            "WARC-Refers-To": make_record_id(refers_to),
        },
        http_header,
    )


def _read_files(batches: Batches) -> Batches:
    for path in (path for batch in batches for path in batch["path"].to_pylist()):
        with files.open_file(path) as stream:
            rows, buffered_bytes = [], 0
            for record in read_records(stream):
                rows.append(_record_to_row(path, record))
                buffered_bytes += record.length + len(record.payload or b"")
                if buffered_bytes >= SLICE_BYTES:
                    yield pa.RecordBatch.from_pylist(rows, _RECORD_SCHEMA)
                    rows, buffered_bytes = [], 0
            yield pa.RecordBatch.from_pylist(rows, _RECORD_SCHEMA)


def _record_to_row(path: str, record: Record) -> dict:
    header_values = {
        column: record.headers.get(header) for column, header in _HEADER_COLUMNS.items()
    }
    return record._asdict() | header_values | {"path": path}
