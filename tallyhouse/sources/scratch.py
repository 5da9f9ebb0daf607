"""Scratch storage in the cluster's shared checkpoint folder, where intermediate results survive executor loss."""

from __future__ import annotations

import functools
import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyhouse.session import settings
from tallyhouse.sizing import input_bytes
from tallyhouse.sources import filesystem

MAX_BROADCAST_ROWS = 1_000_000
MAX_BROADCAST_BYTES = 16 << 20

_allocated_paths: list[str] = []


def get_scratch_root(spark: SparkSession) -> str:
    """The library's folder under `spark.checkpoint.dir`."""
    return f"{_get_shared_folder(spark).rstrip('/')}/tallyhouse"


def new_scratch_path(spark: SparkSession, purpose: str) -> str:
    """Allocate a unique path in the scratch folder."""
    path = f"{get_scratch_root(spark)}/{purpose}-{uuid.uuid4().hex}"
    _allocated_paths.append(path)
    return path


@contextmanager
def releasing_scratch(spark: SparkSession) -> Iterator[None]:
    """On exit, delete the scratch tables that any thread of this process created while the context was active."""
    initial_count = len(_allocated_paths)
    try:
        yield
    finally:
        while len(_allocated_paths) > initial_count:
            filesystem.remove_temp_folder(spark, _allocated_paths.pop())


def materialize(
    rows: DataFrame, purpose: str, compression: str | None = None
) -> DataFrame:
    """Write `rows` to a scratch table and return a DataFrame that reads it.

    Use this for an expensive result that a lazy plan would otherwise recompute, or for a lookup table whose actual
    size Spark needs in order to choose a broadcast join.
    """
    path = new_scratch_path(rows.sparkSession, purpose)
    rows.write.parquet(path, compression=compression)
    return rows.sparkSession.read.schema(rows.schema).parquet(path)


def materialize_lookup(rows: DataFrame, purpose: str) -> DataFrame:
    """Materialize a narrow lookup table for a join with a large table, adding a broadcast hint if it is small enough.

    Broadcasting avoids shuffling the large table. Otherwise the join is a regular one between two stored tables,
    whose skewed partitions adaptive query execution can split.
    """
    lookup_df = materialize(rows, purpose)
    is_small = (
        input_bytes(lookup_df) <= MAX_BROADCAST_BYTES
        and lookup_df.count() <= MAX_BROADCAST_ROWS
    )
    return F.broadcast(lookup_df) if is_small else lookup_df


@contextmanager
def temporary(rows: DataFrame, purpose: str) -> Iterator[DataFrame]:
    """Like `materialize`, but delete the scratch table on exit. Actions that read it must run inside the context."""
    spark = rows.sparkSession
    path = new_scratch_path(rows.sparkSession, purpose)
    try:
        rows.write.parquet(path)
        yield spark.read.schema(rows.schema).parquet(path)
    finally:
        filesystem.remove_temp_folder(spark, path)


@contextmanager
def cached(rows: DataFrame) -> Iterator[DataFrame]:
    """Persist `rows` until the context exits. Lineage is preserved, so losing an executor only causes recomputation."""
    # Without this setting the cache keeps every shuffle partition, however small, and each becomes an output file.
    with settings(
        rows.sparkSession,
        {"spark.sql.optimizer.canChangeCachedPlanOutputPartitioning": "true"},
    ):
        rows.persist()
    try:
        yield rows
    finally:
        rows.unpersist()


def _get_shared_folder(spark: SparkSession) -> str:
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None)
        or spark.sparkContext.getCheckpointDir()
    )
    if checkpoint_dir:
        return checkpoint_dir
    if spark.sparkContext.master.partition("[")[0] != "local":
        raise RuntimeError(
            "Set spark.checkpoint.dir to a folder that all executors can reach."
        )
    return _get_local_temp_folder()


@functools.cache
def _get_local_temp_folder() -> str:
    return tempfile.mkdtemp(prefix="tallyhouse-")
