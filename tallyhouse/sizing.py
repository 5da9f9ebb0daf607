"""Choose join and partitioning strategies from Spark's plan size estimates, without executing the DataFrame."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame

# About 500,000 ledger rows on disk. Decoded for a sort or join, they are at least ten times larger.
STORED_BYTES_PER_TASK = 8 << 20

_UNKNOWN_SIZE = 2**63 - 1


def fits_broadcast(df: DataFrame) -> bool:
    """Whether the estimated size is within `spark.sql.autoBroadcastJoinThreshold`."""
    threshold = (
        df.sparkSession._jsparkSession.sessionState()
        .conf()
        .autoBroadcastJoinThreshold()
    )
    return _estimated_bytes(df._jdf.queryExecution().optimizedPlan()) <= threshold


def input_bytes(df: DataFrame) -> int:
    """Return the total estimated size of the source tables of `df`, excluding those of unknown size."""
    leaf_nodes = df._jdf.queryExecution().analyzed().collectLeaves()
    sizes = (_estimated_bytes(leaf_nodes.apply(i)) for i in range(leaf_nodes.size()))
    return sum(size for size in sizes if size < _UNKNOWN_SIZE)


def estimate_partition_count(df: DataFrame) -> int | None:
    """Return the shuffle partition count that keeps partition size bounded, or None if Spark's default is enough.

    Adaptive query execution only coalesces shuffle partitions, down to about one per core, and never adds any.
    """
    spark = df.sparkSession
    required_partitions = -(-input_bytes(df) // STORED_BYTES_PER_TASK)
    default_partitions = min(
        int(spark.conf.get("spark.sql.shuffle.partitions")),
        spark.sparkContext.defaultParallelism,
    )
    return required_partitions if required_partitions > default_partitions else None


def repartition_by_hash(df: DataFrame, *keys: str) -> DataFrame:
    """Hash-partition `df` by `keys` into partitions of bounded size."""
    num_partitions = estimate_partition_count(df)
    return (
        df.repartition(num_partitions, *keys)
        if num_partitions
        else df.repartition(*keys)
    )


def repartition_by_range(df: DataFrame, *order: str | Column) -> DataFrame:
    """Range-partition `df` by `order` into partitions of bounded size."""
    num_partitions = estimate_partition_count(df)
    return (
        df.repartitionByRange(num_partitions, *order)
        if num_partitions
        else df.repartitionByRange(*order)
    )


def repartitioned_join(
    large_df: DataFrame, other_df: DataFrame, join_keys: list[str], how: str
) -> DataFrame:
    """Join with a partition count sized for `large_df`. Assumes the join keys are not skewed."""
    if num_partitions := estimate_partition_count(large_df):
        large_df = large_df.repartition(num_partitions, *join_keys)
        other_df = other_df.repartition(num_partitions, *join_keys)
    return large_df.join(other_df, join_keys, how)


def _estimated_bytes(plan) -> int:
    return int(str(plan.stats().sizeInBytes()))
