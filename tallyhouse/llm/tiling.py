"""Partition groups of candidate sets into bounded-size tiles, so that no group has to fit in a single task.

A group's members (`pivot`, `doc_id`, `n_shingles`) are split into blocks, and a tile is a pair of blocks. The tiling
functions return each member with its current connected `component` and the `tiles` it belongs to.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tallyhouse.llm.frames import with_running_totals
from tallyhouse.sources.scratch import materialize_lookup, materialize

# Minimum cost of a set, in shingles, when sizing blocks. Larger sets count proportionally more.
MIN_SET_COST = 500


def merge_overlapping_groups(pivots: DataFrame) -> DataFrame:
    """Explode each set's `pivots` into group members, merging a group into a similar-sized one that contains most of it.

    A cluster of near-duplicates produces many groups with almost the same members, which would repeat the same work.
    """
    members = (
        pivots.withColumn("home", F.array_min("pivots"))
        .withColumn("own", F.explode("pivots"))
        .drop("pivots")
    )
    target_sizes = pivots.groupBy(F.array_min("pivots").alias("host")).agg(
        F.count("*").alias("residents")
    )
    merge_targets = (
        members.groupBy("own", "home")
        .count()
        .groupBy("own")
        .agg(
            F.max_by("home", "count").alias("host"),
            F.max("count").alias("hosted"),
            F.sum("count").alias("size"),
        )
        .filter("host != own AND 2 * hosted > size")
        .join(target_sizes, "host")
        .filter("8 * hosted > residents")
        .select("own", "host")
    )
    merged = members.join(
        materialize_lookup(merge_targets, "group-merges"), "own", "left"
    )
    return merged.select(
        F.coalesce("host", "own").alias("pivot"), "doc_id", "n_shingles"
    ).distinct()


def assign_blocks(members: DataFrame, sets_per_block: int) -> DataFrame:
    """Hash-partition each group into `blocks` of about `sets_per_block` sets, dropping single-member groups."""
    members = materialize(members, "candidates")
    n_blocks = F.ceil(F.sum(_set_cost()) / (sets_per_block * MIN_SET_COST))
    block_counts = (
        members.groupBy("pivot")
        .agg(F.when(F.count("*") > 1, n_blocks).alias("blocks"))
        .dropna()
    )
    joined = members.join(materialize_lookup(block_counts, "candidate-groups"), "pivot")
    return joined.withColumns(
        {
            "block": F.pmod(F.xxhash64("pivot", "doc_id"), "blocks"),
            "component": F.col("doc_id"),
        }
    )


def all_pairs_tiles(members: DataFrame) -> DataFrame:
    """Pair each block with every block in its group, including itself."""
    return _assign_tiles(members, F.sequence(F.lit(0), F.col("blocks") - 1))


def adjacent_block_tiles(members: DataFrame) -> DataFrame:
    """Pair each block with the previous and next block. This covers all pairs in groups of up to two blocks."""
    block = F.col("block")
    last_block = F.col("blocks") - 1
    neighbours = F.array_compact(
        F.array(F.when(block > 0, block - 1), F.when(block < last_block, block + 1))
    )
    return _assign_tiles(
        members, F.when(last_block > 0, neighbours).otherwise(F.array(block))
    )


def cross_component_tiles(members: DataFrame, sets_per_block: int) -> DataFrame:
    """Assign tiles for all pairs that could still connect two components, given each member's `component` and `slack`.

    A group's largest component is its `core`, whose members need not be compared with each other. All other members
    are flagged `is_stray`. Two members can only be similar if their slacks sum to at least 0. Core and non-core
    members are therefore split into separate blocks by descending slack, with negative indices for core blocks, and
    each block is paired with only a (possibly empty) prefix of each sequence.
    """
    component_sizes = members.groupBy("pivot", "component").count()
    cores = materialize_lookup(
        component_sizes.groupBy("pivot").agg(
            F.max_by("component", "count").alias("core")
        ),
        "cores",
    )
    is_non_core = F.col("is_stray")
    block = F.col("block")
    members = members.join(cores, "pivot").withColumn(
        "is_stray", F.col("component") != F.col("core")
    )
    members = with_running_totals(
        members,
        {"load": _set_cost()},
        order=[F.desc("slack"), "doc_id"],
        by=["pivot", "is_stray"],
    )
    block_index = F.floor(
        (F.col("load") - _set_cost()) / (sets_per_block * MIN_SET_COST)
    )
    members = materialize(
        members.withColumn(
            "block", F.when(is_non_core, block_index).otherwise(-1 - block_index)
        ),
        "stray-blocks",
    )

    # Sweep line: insert each block at its max slack, and query (`asks`) at the negated value for all blocks so far.
    blocks = members.groupBy("pivot", "block").agg(F.max("slack").alias("slack"))
    events = blocks.withColumn("asks", F.explode(F.lit([False, True])))
    sweep_key = F.when(F.col("asks"), -F.col("slack")).otherwise(F.col("slack"))
    sweep_window = Window.partitionBy("pivot").orderBy(sweep_key.desc())
    inserted_block = F.when(~F.col("asks"), block)
    first_partner = F.least(
        F.when(block >= 0, F.min(inserted_block).over(sweep_window)), F.lit(0)
    )
    last_partner = F.greatest(F.max(inserted_block).over(sweep_window), F.lit(-1))
    partner_ranges = events.withColumns(
        {"first": first_partner, "last": last_partner}
    ).filter("asks AND first <= last")
    paired = members.join(
        materialize_lookup(
            partner_ranges.select("pivot", "block", "first", "last"), "reaches"
        ),
        ["pivot", "block"],
    )
    return _assign_tiles(paired, F.sequence("first", "last"))


def _set_cost() -> Column:
    return F.greatest("n_shingles", F.lit(MIN_SET_COST))


def _assign_tiles(members: DataFrame, partner_blocks: Column) -> DataFrame:
    def make_tile(partner: Column) -> Column:
        return F.struct(
            F.least("block", partner).alias("low_block"),
            F.greatest("block", partner).alias("high_block"),
        )

    return members.select(
        "pivot",
        "doc_id",
        "component",
        F.transform(partner_blocks, make_tile).alias("tiles"),
    )
