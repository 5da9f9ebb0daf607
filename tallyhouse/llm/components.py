"""Distributed connected components for graphs that do not fit on a single machine."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyhouse.sources.scratch import materialize


def connected_components(edges: DataFrame) -> DataFrame:
    """Return each `node` of the edges (`a`, `b`) with the smallest node in its `component`, ignoring self-loops.

    Uses randomised contraction: each node is relabelled with the minimum of itself and its neighbours under a random
    ordering, and the edges are relabelled to match, until no edges remain. The number of iterations is logarithmic in
    the component size, even for long chains. Iterations use only aggregations and equi-joins, so Spark can handle skew
    from high-degree nodes, and each is materialized, so losing an executor costs at most one iteration.
    """
    edges = materialize(_distinct_edges(edges), "edges")
    label_mappings = []
    while not edges.isEmpty():
        label_mapping = materialize(
            _min_neighbour_labels(edges, len(label_mappings)), "renaming"
        )
        label_mappings.append(label_mapping)
        edges = materialize(
            _distinct_edges(
                _relabel_nodes(
                    _relabel_nodes(edges, "a", label_mapping), "b", label_mapping
                )
            ),
            "edges",
        )
    if not label_mappings:
        return edges.toDF("node", "component")
    labels = reduce(
        lambda acc, mapping: _relabel_nodes(mapping, "name", acc),
        reversed(label_mappings),
    )
    component_ids = labels.groupBy("name").agg(F.min("node").alias("component"))
    return labels.join(materialize(component_ids, "components"), "name").select(
        "node", "component"
    )


def update_components(components: DataFrame, edges: DataFrame) -> DataFrame:
    """Update a `connected_components` result with new edges, whose endpoints must be component ids or new nodes."""
    merged = materialize(connected_components(edges), "merged-components")
    relabelled = _relabel_nodes(components, "component", merged.toDF("node", "name"))
    return relabelled.unionByName(merged.join(components, "node", "left_anti")).select(
        "node", "component"
    )


def _distinct_edges(edges: DataFrame) -> DataFrame:
    ordered = edges.select(
        F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b")
    )
    return ordered.filter(F.col("a") < F.col("b")).distinct()


def _min_neighbour_labels(edges: DataFrame, iteration: int) -> DataFrame:
    """Return each node's new label as `name`.

    The first iteration orders by id, which contracts a star centred on its smallest node in a single step.
    """

    def sort_key(node_col: str) -> Column:
        return F.xxhash64(F.lit(iteration), node_col) if iteration else F.col(node_col)

    symmetric_edges = edges.toDF("node", "other").unionByName(
        edges.toDF("other", "node")
    )
    min_neighbours = symmetric_edges.groupBy("node").agg(
        F.min_by("other", sort_key("other")).alias("other")
    )
    label = F.when(sort_key("other") < sort_key("node"), F.col("other")).otherwise(
        F.col("node")
    )
    return min_neighbours.select("node", label.alias("name"))


def _relabel_nodes(df: DataFrame, column: str, label_mapping: DataFrame) -> DataFrame:
    joined = df.join(
        label_mapping.select(
            F.col("node").alias(column), F.col("name").alias("new_name")
        ),
        column,
        "left",
    )
    return joined.withColumn(column, F.coalesce("new_name", column)).drop("new_name")
