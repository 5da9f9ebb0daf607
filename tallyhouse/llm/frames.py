"""Shared DataFrame transformations: deduplication, id filtering and running totals."""

from __future__ import annotations

import operator
from collections.abc import Callable, Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tallyhouse.sources.scratch import materialize_lookup, materialize


def deduplicate_by_id(df: DataFrame, key: str = "doc_id") -> DataFrame:
    """Drop rows with a null id and keep one row per id, choosing the one whose JSON serialization sorts first.

    Duplicate detection reads only the id column, and only rows with duplicate ids are aggregated.
    """
    df = df.filter(F.col(key).isNotNull())
    duplicate_ids = df.groupBy(key).count().filter(F.col("count") > 1).select(key)
    if duplicate_ids.isEmpty():
        return df
    duplicate_ids = materialize_lookup(duplicate_ids, "repeated-ids")
    packed = df.select(key, F.struct("*").alias("row"))
    first_row = F.min_by("row", F.to_json("row", {"ignoreNullFields": "false"}))
    deduplicated = (
        packed.join(duplicate_ids, key, "left_semi")
        .groupBy(key)
        .agg(first_row.alias("row"))
    )
    return (
        packed.join(duplicate_ids, key, "left_anti")
        .unionByName(deduplicated)
        .select("row.*")
    )


def exclude_ids(
    df: DataFrame, excluded_df: DataFrame, key: str = "doc_id"
) -> DataFrame:
    """Anti-join `df` against the ids in `excluded_df`, preserving column order."""
    ids = materialize_lookup(excluded_df.select(key), "unwanted-ids")
    return df.join(ids, df[key] == ids[key], "left_anti")


class RunningAggregate(NamedTuple):
    """An integer aggregate with identity 0, and a function that merges two partial results."""

    aggregate: Callable[[Column | str], Column]
    merge: Callable[[Column, Column], Column]


SUM = RunningAggregate(F.sum, operator.add)
XOR = RunningAggregate(F.bit_xor, lambda left, right: left.bitwiseXOR(right))


def with_running_totals(
    df: DataFrame,
    totals: dict[str, Column],
    order: Sequence[Column | str],
    by: Sequence[str] = (),
    how: RunningAggregate = SUM,
) -> DataFrame:
    """Add inclusive running totals within each `by` group, sorted by `order`, which must have no ties.

    Rows are range-partitioned evenly, regardless of group skew. Each partition is aggregated independently, and
    the one group that continues from earlier partitions has its previous total carried over.
    """
    # Range boundaries come from random sampling, so materialize the partitioning before anything depends on it.
    partitioned = df.repartitionByRange(*by, *order).withColumn(
        "_range", F.spark_partition_id()
    )
    partitioned = materialize(partitioned, "ranges").withColumn(
        "_group", F.struct(F.lit(0).alias("_all"), *by)
    )

    carry_window = (
        Window.partitionBy("_group")
        .orderBy("_range")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    carries = (
        partitioned.groupBy("_group", "_range")
        .agg(*(how.aggregate(value).alias(name) for name, value in totals.items()))
        .withColumn(
            "_carry",
            F.struct(
                *(how.aggregate(name).over(carry_window).alias(name) for name in totals)
            ),
        )
        .withColumn("_continues", F.count("*").over(carry_window) > 0)
        .filter("_continues")
        .select("_group", "_range", "_carry")
    )
    local_window = (
        Window.partitionBy("_range", "_group")
        .orderBy(*order)
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    running_totals = {
        name: how.merge(
            how.aggregate(value).over(local_window),
            F.coalesce(F.col("_carry")[name], F.lit(0)),
        )
        for name, value in totals.items()
    }
    # Safe to broadcast: there is at most one carry row per shuffle partition.
    with_carries = partitioned.join(F.broadcast(carries), ["_group", "_range"], "left")
    return with_carries.withColumns(running_totals).drop("_group", "_range", "_carry")
