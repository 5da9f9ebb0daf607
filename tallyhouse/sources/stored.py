"""Versioned Parquet tables with atomic writes."""

from __future__ import annotations

import json
import uuid
from collections.abc import Callable
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from tallyhouse.sizing import input_bytes
from tallyhouse.sources import filesystem
from tallyhouse.sources.scratch import new_scratch_path

# A restart replays only the most recent writes, so only their tags are retained.
MAX_RETAINED_TAGS = 16
# Writes with more input than this use zstd. Smaller ones keep the default codec, as Spark broadcasts by file size.
DENSELY_PACKED_BYTES = 64 << 20


class Write(NamedTuple):
    """A data subfolder that belongs to a table snapshot.

    `merges` is the compaction level of an append, or None for a write that is never compacted. A `KeyIndexedTable`
    records the `key_ranges` of the active files, and `is_whole` says whether every file in the folder is active.
    """

    folder: str
    merges: int | None
    key_ranges: dict[str, list[int]] | None = None
    is_whole: bool = True


def empty_dataframe(spark: SparkSession, schema: StructType) -> DataFrame:
    """Return an empty DataFrame that the optimizer recognizes as empty."""
    null_columns = (
        f"cast(NULL AS {field.dataType.simpleString()}) AS {field.name}"
        for field in schema
    )
    return spark.sql(f"SELECT {', '.join(null_columns)} WHERE false")


class StoredTable:
    """A table stored as one subfolder per write, with numbered commit files that list each snapshot's subfolders.

    Data is never overwritten, so an interrupted job leaves the previous snapshot readable, and a job can replace a
    table with a DataFrame derived from it. Concurrent readers are supported, but only one writer at a time. Only the
    latest commit is read, and it is located without listing the earlier ones.

    A write may carry a `tag`, such as a batch ID, as an idempotency key. Repeating the tag of a recent write is a
    no-op, which makes restarts safe.

    If `retained_writes` is set, a subfolder written by this instance is deleted that many writes after it has been
    superseded.
    """

    retained_writes: int | None = None
    rows_per_file = 20_000_000

    def __init__(
        self, spark: SparkSession, path: str, schema: StructType | None = None
    ):
        self.spark = spark
        self.path = path.rstrip("/")
        self._schema = schema
        self._number = 0
        self._writes: list[Write] = []
        self._tagged: dict[str, str] = {}
        # Maps each subfolder written by this instance to the last version that referenced it.
        self._own: dict[str, int] = {}

    @classmethod
    def scratch(cls, spark: SparkSession, purpose: str) -> StoredTable:
        """Return a new table in the shared scratch folder."""
        return cls(spark, new_scratch_path(spark, purpose))

    @property
    def name(self) -> str:
        return self.path.rpartition("/")[2]

    def companion(self, suffix: str, schema: StructType | None = None) -> StoredTable:
        """Return a sibling table for the state that a job needs to maintain this one."""
        return StoredTable(self.spark, f"{self.path}_{suffix}", schema)

    def exists(self) -> bool:
        return bool(self._current())

    def has(self, tag: str) -> bool:
        """Return whether a recent write with this tag has been committed."""
        self._current()
        return tag in self._tagged

    def next_number(self) -> int:
        """Return the version number of the next write. Versions start at 1."""
        self._current()
        return self._number + 1

    def read(self) -> DataFrame:
        """Read the current snapshot. Later writes do not affect the returned DataFrame."""
        return self._scan(self.current_paths())

    def read_tagged(self, tag: str) -> DataFrame:
        """Read the rows of the recent write with this tag."""
        self._current()
        return self._scan([f"{self.path}/{self._tagged[tag]}"])

    def replace(self, df: DataFrame, tag: str = "") -> DataFrame:
        """Replace the table's contents with `df` and return the written rows."""
        return self._store(df, tag, kept=[])

    def append(self, df: DataFrame, tag: str = "") -> DataFrame:
        """Append `df` and return the written rows."""
        return self._store(df, tag, kept=self._current(), merges=0)

    def create_if_absent(self, build_initial_df: Callable[[], DataFrame]) -> None:
        if not self.exists():
            self.replace(build_initial_df())

    def compact(self, at_least: int = 2) -> None:
        """Run tiered compaction: repeatedly merge the latest same-level appends while there are `at_least` of them.

        The number of subfolders and the write amplification both grow logarithmically with the number of appends.
        """
        while (writes := self._current()) and (level := writes[-1].merges) is not None:
            start = len(writes)
            while start and writes[start - 1].merges == level:
                start -= 1
            if len(writes) - start < max(at_least, 2):
                return
            self._store(
                self.arranged(self._scan(self._paths(writes[start:]))),
                "",
                writes[:start],
                level + 1,
            )

    def arranged(self, df: DataFrame) -> DataFrame:
        """Cluster rows for this table's file layout. The base implementation returns them unchanged."""
        return df

    def current_paths(self) -> list[str]:
        """Return the subfolders and files in the current snapshot."""
        return self._paths(self._current())

    def superseded_paths(self) -> list[str]:
        """Return superseded subfolders, which a retention policy can delete once no reader or restart needs them."""
        active_folders = {write.folder for write in self._current()}
        folders = (
            name
            for name in filesystem.child_sizes(self.spark, self.path)
            if name[:10].isdigit()
        )
        return [
            f"{self.path}/{name}"
            for name in folders
            if name not in active_folders and int(name[:10]) <= self._number
        ]

    def _store(
        self, df: DataFrame, tag: str, kept: list[Write], merges: int | None = None
    ) -> DataFrame:
        if self.has(tag):
            return self.read_tagged(tag)
        version = self._number + 1
        folder = f"{version:010d}-{uuid.uuid4().hex[:12]}"
        codec = "zstd" if input_bytes(df) > DENSELY_PACKED_BYTES else None
        df.write.option("maxRecordsPerFile", self.rows_per_file).parquet(
            f"{self.path}/{folder}", compression=codec
        )
        self._schema = df.schema
        writes = [*kept, self._described(Write(folder, merges))]
        folders_by_tag = (
            dict([*self._tagged.items(), (tag, folder)][-MAX_RETAINED_TAGS:])
            if tag
            else self._tagged
        )
        commit = {
            "schema": df.schema.jsonValue(),
            "writes": writes,
            "tagged": folders_by_tag,
        }
        filesystem.write_bytes(
            self.spark, self._commit_path(version), json.dumps(commit).encode()
        )
        self._number, self._writes, self._tagged = version, writes, folders_by_tag
        if self.retained_writes is not None:
            self._own[folder] = version
            self._release_superseded()
        return self._scan([f"{self.path}/{folder}"])

    def _described(self, write: Write) -> Write:
        return write

    def _release_superseded(self) -> None:
        active_folders = {write.folder for write in self._writes}
        for folder, last_active_version in list(self._own.items()):
            if folder in active_folders:
                self._own[folder] = self._number
            elif (
                self._number - last_active_version > self.retained_writes
                and folder not in self._tagged.values()
            ):
                filesystem.remove_temp_folder(self.spark, f"{self.path}/{folder}")
                del self._own[folder]

    def _paths(self, writes: list[Write]) -> list[str]:
        return [
            f"{self.path}/{write.folder}/{file}".rstrip("/")
            for write in writes
            for file in ([""] if write.is_whole else write.key_ranges)
        ]

    def _scan(self, paths: list[str]) -> DataFrame:
        if self._schema is None:
            raise FileNotFoundError(f"No finished write in {self.path}")
        return (
            self.spark.read.schema(self._schema).parquet(*paths)
            if paths
            else empty_dataframe(self.spark, self._schema)
        )

    def _current(self) -> list[Write]:
        """Refresh to the latest commit and return its writes. Versions have no gaps, so exponential search finds it."""
        latest_version, step = self._number, 1
        while filesystem.exists(self.spark, self._commit_path(latest_version + step)):
            latest_version = latest_version + step
            step = 2 * step
        while step := step // 2:
            latest_version += step * filesystem.exists(
                self.spark, self._commit_path(latest_version + step)
            )
        if latest_version > self._number:
            commit = json.loads(
                filesystem.read_bytes(self.spark, self._commit_path(latest_version))
            )
            self._number, self._tagged, self._schema = (
                latest_version,
                commit["tagged"],
                StructType.fromJson(commit["schema"]),
            )
            self._writes = [Write(*write) for write in commit["writes"]]
        return self._writes

    def _commit_path(self, version: int) -> str:
        return f"{self.path}/_commits/{version:010d}.json"
