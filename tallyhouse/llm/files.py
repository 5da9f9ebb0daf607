"""Binary file I/O from within Spark tasks, on any file system that Arrow supports.

A file is written to a temporary path and renamed only once complete, with a content checksum in its final name. This
prevents retried or speculative tasks from corrupting each other's output. The folder's manifest is committed by Spark
and is the source of truth for which files are valid.
"""

from __future__ import annotations

import math
import posixpath
import re
import uuid
import zlib
from collections.abc import Iterable
from urllib.parse import quote

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyhouse.sources.stored import StoredTable

MANIFEST_NAME = "_manifest"
BYTES_PER_TASK = 128 << 20


def write_file(
    folder: str, stem: str, suffix: str, chunks: Iterable[bytes]
) -> tuple[str, int]:
    """Stream chunks to a file and return its name and size in bytes."""
    filesystem, folder_path = _resolve_filesystem(folder)
    filesystem.create_dir(folder_path)
    temp_path = posixpath.join(folder_path, f".{stem}-{uuid.uuid4().hex}.unfinished")
    checksum = size = 0
    with filesystem.open_output_stream(
        temp_path, compression=None, buffer_size=1 << 20
    ) as stream:
        for chunk in chunks:
            size += stream.write(chunk)
            checksum = zlib.crc32(chunk, checksum)
    filename = f"{stem}-{checksum:08x}{suffix}"
    filesystem.move(temp_path, posixpath.join(folder_path, filename))
    return filename, size


def open_file(path: str) -> pa.NativeFile:
    """Open a file for random-access reads. Files on a local or mounted file system are memory-mapped."""
    filesystem, resolved_path = _resolve_filesystem(path)
    if isinstance(filesystem, fs.LocalFileSystem):
        return pa.memory_map(resolved_path)
    return filesystem.open_input_file(resolved_path)


def commit_manifest(written_files: DataFrame, folder: str) -> DataFrame:
    """Run the file-writing tasks and overwrite the manifest with their output rows (`file`, `bytes`, ...)."""
    StoredTable(written_files.sparkSession, f"{folder}/{MANIFEST_NAME}").replace(
        written_files
    )
    return read_manifest(written_files.sparkSession, folder)


def read_manifest(spark: SparkSession, folder: str) -> DataFrame:
    """Return one row per file in the folder's manifest, with its full `path`."""
    return (
        StoredTable(spark, f"{folder}/{MANIFEST_NAME}")
        .read()
        .withColumn("path", F.concat(F.lit(f"{folder}/"), "file"))
    )


def repartition_by_size(files: DataFrame) -> DataFrame:
    """Repartition a file listing, choosing the number of partitions from its total `bytes`."""
    n_files, total_bytes = files.agg(
        F.count("*"), F.coalesce(F.sum("bytes"), F.lit(0))
    ).first()
    target_partitions = max(
        2 * files.sparkSession.sparkContext.defaultParallelism,
        math.ceil(total_bytes / BYTES_PER_TASK),
    )
    return files.repartition(max(1, min(n_files, target_partitions)))


def _resolve_filesystem(path: str) -> tuple[fs.FileSystem, str]:
    """Resolve a path with Arrow, which expects a standard URI. Hadoop paths are unescaped and use `s3a:` for S3."""
    uri = (
        path
        if path.startswith("/")
        else quote(re.sub("^s3a:", "s3:", path), safe=":/@")
    )
    return fs.FileSystem.from_uri(uri)
