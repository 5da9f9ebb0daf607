"""Exact similarity self-join of documents on the Jaccard similarity of their word shingles.

1. Compute PartEnum signatures for every text. Two aggregations prune the documents that share too few signatures
   to have a match, which is most of them. Shingle sets are materialized only for the rest, and identical sets are
   deduplicated.
2. Sets that share a signature are candidates. Signatures with the same minimum document id (the pivot) form one
   group, so each set is shuffled once per group rather than once per signature or pair.
3. Verify groups in tiles of bounded size. A group too large for one tile is first linked through a chain of
   adjacent-block tiles. Only cross-component pairs then remain, and an upper bound on overlap prunes most of them.
"""

from __future__ import annotations

from collections.abc import Callable
from fractions import Fraction
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tallyhouse.llm import tiling
from tallyhouse.llm.batches import Batches, map_batches, slice_batches
from tallyhouse.llm.components import connected_components, update_components
from tallyhouse.llm.frames import deduplicate_by_id, exclude_ids
from tallyhouse.llm.partenum import PartEnum
from tallyhouse.llm.shingles import OverlapMatrix, ShingleSets
from tallyhouse.sources.scratch import materialize_lookup, materialize


class JaccardJoin:
    """Find documents (`doc_id`, `text`) whose shingle sets have a Jaccard similarity of at least `threshold`.

    Text is split on ASCII whitespace, with A-Z lowercased. A text with fewer than `shingle_words` words is a single
    shingle; null or blank text has no shingles and never matches. Texts are not truncated, and shingles are compared
    by 64-bit hash. Rows with a null id are dropped, duplicate ids are deduplicated, and other columns are ignored.
    Empty input returns no rows. Each task holds two blocks of about `block_sets` sets.
    """

    def __init__(
        self,
        documents: DataFrame,
        shingle_words: int = 5,
        threshold: float = 0.8,
        block_sets: int = 1024,
    ):
        self._scheme = PartEnum(Fraction(threshold).limit_denominator(10_000))
        self._block_sets = block_sets
        texts = deduplicate_by_id(
            documents.select(F.col("doc_id").cast("long"), "text")
        )
        self._loners = materialize(
            _loners(texts, shingle_words, self._scheme), "loners"
        )
        sets = materialize(
            _build_shingle_sets(exclude_ids(texts, self._loners), shingle_words),
            "shingle-sets",
        )
        self._copies = materialize(_with_representatives(sets), "copies")
        self._sets = exclude_ids(
            sets, self._copies.filter(F.col("doc_id") != F.col("representative_id"))
        )
        pivots = materialize(_compute_pivots(self._sets, self._scheme), "pivots")
        self._members = tiling.assign_blocks(
            tiling.merge_overlapping_groups(pivots), block_sets
        )

    def membership(self) -> DataFrame:
        """Return `doc_id`, `n_shingles` and `representative_id`, the minimum id with an identical non-empty set."""
        return self._copies.unionByName(
            self._loners.withColumn("representative_id", F.col("doc_id"))
        )

    def links(self) -> DataFrame:
        """Return all similar pairs of representatives, `a` < `b`. Prefer `components` if near-duplicates are common."""
        return self._verified(
            tiling.all_pairs_tiles(self._members), _all_edges
        ).distinct()

    def components(self) -> DataFrame:
        """Return each document's `membership` and `component_id`, the minimum id in its connected component."""
        components = connected_components(
            self._verified(tiling.adjacent_block_tiles(self._members), _spanning_edges)
        )
        large_groups = self._members.filter(F.col("blocks") > 2).drop("block", "blocks")
        if not large_groups.isEmpty():
            components = materialize(components, "chained-components")
            tiles = tiling.cross_component_tiles(
                self._with_slack(large_groups, components), self._block_sets
            )
            components = update_components(
                components, self._verified(tiles, _spanning_edges)
            )

        joined = self._copies.join(
            components.withColumnRenamed("node", "representative_id"),
            "representative_id",
            "left",
        )
        all_documents = joined.unionByName(self._loners, allowMissingColumns=True)
        return all_documents.select(
            "doc_id",
            "n_shingles",
            F.coalesce("component", "representative_id", "doc_id").alias(
                "component_id"
            ),
            F.coalesce("representative_id", "doc_id").alias("representative_id"),
        )

    def _with_slack(self, members: DataFrame, components: DataFrame) -> DataFrame:
        """Add each member's current `component` and the `slack` used to prune cross-component pairs.

        A set's overlap with a set in another component is at most the number of its shingles that occur in multiple
        components. For a similar pair, the mean of these two bounds is at least the overlap that the threshold
        requires, so their slacks sum to 0 or more.
        """
        joined = members.drop("component").join(
            components.toDF("doc_id", "component"), "doc_id", "left"
        )
        members = materialize(
            joined.withColumn("component", F.coalesce("component", "doc_id")),
            "large-groups",
        )
        sets = (
            members.select("doc_id", "component")
            .distinct()
            .join(self._sets.select("doc_id", "shingles"), "doc_id")
        )
        postings = map_batches(
            sets, _explode_shingles, "shingle long, doc_id long, component long"
        )
        shingle_flags = postings.groupBy("shingle").agg(
            (F.min("component") < F.max("component")).alias("is_common")
        )
        common_counts = (
            postings.join(
                materialize_lookup(
                    shingle_flags.filter("is_common"), "common-shingles"
                ),
                "shingle",
            )
            .groupBy("doc_id")
            .count()
        )
        numerator, denominator = self._scheme.threshold.as_integer_ratio()
        slack = F.col("count") * (numerator + denominator) - 2 * numerator * F.col(
            "n_shingles"
        )
        return materialize(
            members.join(common_counts, "doc_id")
            .withColumn("slack", slack)
            .drop("count"),
            "slack",
        )

    def _verified(
        self, members: DataFrame, verify: Callable[[pa.Table, OverlapMatrix], pa.Table]
    ) -> DataFrame:
        threshold = self._scheme.threshold

        def verify_tile(tile: pa.Table) -> pa.Table:
            return verify(
                tile, OverlapMatrix(ShingleSets.from_bytes(tile["shingles"]), threshold)
            )

        with_shingles = members.join(self._sets.select("doc_id", "shingles"), "doc_id")
        tile_rows = with_shingles.select(
            "pivot", F.inline("tiles"), "doc_id", "component", "shingles"
        )
        return tile_rows.groupBy("pivot", "low_block", "high_block").applyInArrow(
            verify_tile, "a long, b long"
        )


def drop_near_duplicates(
    documents: DataFrame, shingle_words: int = 5, threshold: float = 0.8
) -> DataFrame:
    """Keep the document with the minimum id in each connected component, with all its columns. See `JaccardJoin`."""
    documents = deduplicate_by_id(documents)
    components = JaccardJoin(documents, shingle_words, threshold).components()
    return exclude_ids(
        documents, components.filter(F.col("doc_id") != F.col("component_id"))
    )


def _loners(texts: DataFrame, width: int, scheme: PartEnum) -> DataFrame:
    """Return `doc_id` and `n_shingles` for documents with too many unique signatures to match any other."""
    columns = ("doc_id", "n_shingles", "enough")
    schema = "signature long, doc_id long, n_shingles long, enough long"
    signatures = map_batches(
        texts, partial(_compute_signatures, width=width, scheme=scheme), schema
    )
    buckets = signatures.groupBy("signature").agg(
        F.count("*").alias("sets"), *(F.max(c).alias(c) for c in columns)
    )
    unique_counts = buckets.filter(F.col("sets") == 1).groupBy(*columns).count()
    return unique_counts.filter(F.col("count") >= F.col("enough")).select(
        "doc_id", "n_shingles"
    )


def _compute_signatures(batches: Batches, width: int, scheme: PartEnum) -> Batches:
    for batch in slice_batches(batches, "text"):
        sets = ShingleSets.of_texts(batch["text"], width)
        bands = list(scheme.signatures(sets))
        n_signatures, min_spare = np.zeros((2, batch.num_rows), np.int64)
        for signatures in reversed(bands):
            n_signatures += np.bincount(signatures.owners, minlength=batch.num_rows)
            min_spare[signatures.owners] = signatures.spare
        docs = pa.record_batch(
            {
                "doc_id": batch["doc_id"],
                "n_shingles": sets.sizes,
                "enough": n_signatures - min_spare,
            }
        )
        for signatures in bands:
            yield docs.take(signatures.owners).add_column(
                0, "signature", pa.array(signatures.values)
            )


def _build_shingle_sets(texts: DataFrame, width: int) -> DataFrame:
    def compute_shingles(batches: Batches) -> Batches:
        for batch in slice_batches(batches, "text"):
            sets = ShingleSets.of_texts(batch["text"], width)
            yield pa.record_batch(
                {
                    "doc_id": batch["doc_id"],
                    "n_shingles": sets.sizes,
                    "shingles": sets.to_bytes(),
                }
            )

    sets = map_batches(
        texts, compute_shingles, "doc_id long, n_shingles long, shingles binary"
    )
    return sets.withColumn("digest", F.unhex(F.sha2("shingles", 256)))


def _with_representatives(sets: DataFrame) -> DataFrame:
    non_empty = sets.filter(F.col("n_shingles") > 0)
    digest_groups = non_empty.groupBy("digest").agg(
        F.min("doc_id").alias("first_id"), F.count("*").alias("copies")
    )
    joined = sets.join(
        materialize_lookup(digest_groups.filter(F.col("copies") > 1), "equal-sets"),
        "digest",
        "left",
    )
    return joined.select(
        "doc_id",
        "n_shingles",
        F.coalesce("first_id", "doc_id").alias("representative_id"),
    )


def _compute_pivots(sets: DataFrame, scheme: PartEnum) -> DataFrame:
    """Return `doc_id`, `n_shingles` and `pivots`, such that any two similar sets share a pivot."""

    def generate_signatures(batches: Batches) -> Batches:
        for batch in slice_batches(batches, "shingles"):
            for band_signatures in scheme.signatures(
                ShingleSets.from_bytes(batch["shingles"])
            ):
                yield pa.record_batch(
                    {
                        "signature": band_signatures.values,
                        "doc_id": batch["doc_id"].take(band_signatures.owners),
                        "n_shingles": batch["n_shingles"].take(band_signatures.owners),
                        "band": np.full(
                            len(band_signatures.values), band_signatures.band
                        ),
                        "spare": np.full(
                            len(band_signatures.values), band_signatures.spare
                        ),
                    }
                )

    schema = "signature long, doc_id long, n_shingles long, band long, spare long"
    signatures = map_batches(
        sets.select("doc_id", "n_shingles", "shingles"), generate_signatures, schema
    )
    buckets = signatures.groupBy("signature").agg(
        F.count("*").alias("sets"), F.min("doc_id").alias("pivot")
    )
    shared = signatures.join(
        materialize(buckets.filter(F.col("sets") > 1), "shared-signatures"), "signature"
    )
    frequency_window = Window.partitionBy("doc_id", "band").orderBy(
        F.desc("sets"), "signature"
    )
    ranked = shared.repartition("doc_id").withColumn(
        "rank", F.row_number().over(frequency_window)
    )
    required = ranked.filter(F.col("rank") > F.col("spare"))
    return required.groupBy("doc_id", "n_shingles").agg(
        F.collect_set("pivot").alias("pivots")
    )


def _explode_shingles(batches: Batches) -> Batches:
    for batch in slice_batches(batches, "shingles"):
        sets = ShingleSets.from_bytes(batch["shingles"])
        docs = batch.select(["doc_id", "component"]).take(sets.owners())
        yield docs.add_column(0, "shingle", pa.array(sets.hashes.view(np.int64)))


def _all_edges(tile: pa.Table, matrix: OverlapMatrix) -> pa.Table:
    ids = tile["doc_id"].to_numpy()
    neighbors = [
        matrix.similar(i, np.flatnonzero(ids > ids[i])) for i in range(len(ids))
    ]
    return pa.table(
        {
            "a": np.repeat(ids, [len(indices) for indices in neighbors]),
            "b": ids[np.concatenate(neighbors)],
        }
    )


def _spanning_edges(tile: pa.Table, matrix: OverlapMatrix) -> pa.Table:
    """Return at most one edge per set, preserving the tile's connectivity. Already connected sets are not compared."""
    old_labels = tile["component"].to_numpy()
    labels = old_labels.copy()
    for i in range(1, len(labels)):
        neighbors = matrix.similar(i, np.flatnonzero(labels[:i] != labels[i]))
        if len(neighbors):
            merged_labels = np.append(labels[neighbors], labels[i])
            labels[np.isin(labels, merged_labels)] = merged_labels.min()
    return pa.table(
        {"a": labels[labels != old_labels], "b": old_labels[labels != old_labels]}
    )
