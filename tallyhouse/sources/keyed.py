"""Versioned tables with min/max file skipping, so a batch reads and rewrites only files that may contain its keys."""

from __future__ import annotations

from bisect import bisect_left, bisect_right
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tallyhouse.functions.search import constant_array, count_while
from tallyhouse.sources.stored import StoredTable, Write


class KeyIndexedTable(StoredTable):
    """A table that tracks the min and max `key` of each file. The key is a bigint column or SQL expression.

    Results are correct for any row order, but file skipping is only effective when key ranges are narrow, as when keys
    increase over time or rows are clustered with `arranged`. `keys` arguments are DataFrames with one bigint column.
    """

    def __init__(
        self, spark: SparkSession, path: str, key: str, schema: StructType | None = None
    ):
        super().__init__(spark, path, schema)
        self.key = key

    @classmethod
    def over(cls, table: StoredTable, key: str) -> KeyIndexedTable:
        """Open an existing table with the same settings, indexed by `key`."""
        indexed_table = cls(table.spark, table.path, key, table._schema)
        indexed_table.retained_writes, indexed_table.rows_per_file = (
            table.retained_writes,
            table.rows_per_file,
        )
        return indexed_table

    def arranged(self, df: DataFrame) -> DataFrame:
        """Range-partition and sort by key, salted with a hash of the first column so a hot key can span files."""
        sort_columns = [F.expr(self.key), F.xxhash64(df.columns[0])]
        return df.repartitionByRange(*sort_columns).sortWithinPartitions(*sort_columns)

    def read_around(self, keys: DataFrame) -> DataFrame:
        """Read every file that may contain one of `keys`. Non-matching rows are not filtered out."""
        return self._scan_files(self._files_around(keys))

    def read_from(self, min_key: int) -> DataFrame:
        """Read every file that contains a key of at least `min_key`. Rows with lower keys are not filtered out."""
        return self._scan_files(
            [file for file, (_, high) in self._key_ranges().items() if high >= min_key]
        )

    def rewrite(
        self, keys: DataFrame, transform: Callable[[DataFrame], DataFrame]
    ) -> DataFrame:
        """Replace the files that may contain `keys` with `transform(read_around(keys))`; return the written rows."""
        affected_files = set(self._files_around(keys))
        kept_writes = []
        for write in self._writes:
            kept_ranges = {
                name: bounds
                for name, bounds in write.key_ranges.items()
                if (write.folder, name) not in affected_files
            }
            if kept_ranges:
                kept_writes.append(
                    write._replace(
                        key_ranges=kept_ranges,
                        is_whole=write.is_whole and kept_ranges == write.key_ranges,
                    )
                )
        return self._store(
            transform(self._scan_files(sorted(affected_files))), "", kept_writes
        )

    def _files_around(self, keys: DataFrame) -> list[tuple[str, str]]:
        """Find the files that may contain `keys`. Keys are bucketed by file bounds so only bucket IDs are collected."""
        ranges = self._key_ranges()
        boundaries = sorted(
            {
                bound
                for low, high in ranges.values()
                for bound in (low, high + 1)
                if bound < 2**63
            }
        )
        if not boundaries:
            return []
        bucket_id = count_while(
            f"get({constant_array(boundaries)}, {{i}}) <= key", len(boundaries)
        )
        buckets = sorted(
            row[0] for row in keys.toDF("key").select(bucket_id).distinct().collect()
        )
        return [
            file
            for file, (low, high) in ranges.items()
            if bisect_left(buckets, bisect_right(boundaries, low))
            < bisect_right(buckets, bisect_right(boundaries, high))
        ]

    def _key_ranges(self) -> dict[tuple[str, str], list[int]]:
        """Map (folder, file name) to [min, max] key. Ranges for unindexed writes are computed on first use."""
        self._writes = [self._described(write) for write in self._current()]
        file_ranges = (
            ((write.folder, name), bounds)
            for write in self._writes
            for name, bounds in write.key_ranges.items()
        )
        return {file: bounds for file, bounds in file_ranges if None not in bounds}

    def _described(self, write: Write) -> Write:
        if write.key_ranges is not None:
            return write
        keys = self._scan(self._paths([write])).selectExpr(
            "_metadata.file_name", f"{self.key} AS key"
        )
        file_stats = keys.groupBy("file_name").agg(F.min("key"), F.max("key")).collect()
        return write._replace(
            key_ranges={name: [low, high] for name, low, high in file_stats}
        )

    def _scan_files(self, files: list[tuple[str, str]]) -> DataFrame:
        return self._scan([f"{self.path}/{folder}/{name}" for folder, name in files])
