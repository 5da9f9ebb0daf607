"""Mix data sources to target weights using weighted fair queueing.

Each source is a queue of its documents, reshuffled every epoch. A document's virtual finish time is its queue's
cumulative word count, including that document, divided by the source's target. The queues are merged by finish time
and truncated at the budget, so every contiguous range of the mix has the target proportions. Only ids and sizes are
sorted, and no source has to fit in a single task.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyhouse.llm.expressions import text_or_empty, words
from tallyhouse.llm.frames import deduplicate_by_id, with_running_totals
from tallyhouse.sources.scratch import materialize_lookup, materialize


def cyclic_weights(documents: DataFrame, cycle: Sequence[float]) -> DataFrame:
    """Return `source` and `weight`, assigning `cycle` round-robin to sources sorted by code point, nulls last."""
    sources = documents.select("source").distinct()
    numbered = with_running_totals(
        sources, {"number": F.lit(1)}, order=[F.asc_nulls_last("source")]
    )
    cycle_index = ((F.col("number") - 1) % len(cycle)).cast("int")
    return numbered.select(
        "source",
        F.get(F.lit([float(weight) for weight in cycle]), cycle_index).alias("weight"),
    )


class FairMix:
    """A mix of `documents` (`doc_id`, `text`, `source`) according to `weights` (`source`, `weight`).

    The budget is `budget_ratio` times the total word count, allocated to sources by weight. Each source is capped at
    `max_epochs` times its own word count, and any shortfall is redistributed to the others. Documents are never
    split, so a source may miss its target by about one document, but the budget is never exceeded. The mix is
    deterministic for a given `seed`.

    A null source is treated like any other. Sources without a positive weight and null or blank texts are never
    sampled. Rows with a null id are dropped, duplicate ids are deduplicated, and ties are broken by id. Other
    columns do not affect sampling, and empty input produces an empty mix.
    """

    def __init__(
        self,
        documents: DataFrame,
        weights: DataFrame,
        budget_ratio: float = 1.0,
        max_epochs: int = 1,
        seed: int = 0,
    ):
        if budget_ratio < 0 or max_epochs < 1:
            raise ValueError(
                "The budget cannot be negative, and there must be at least one epoch"
            )
        self._documents = deduplicate_by_id(documents)
        # Wrap the source in a struct to get a null-safe join key.
        queue_key = F.struct("source").alias("queue")
        word_count = F.size(words(text_or_empty())).cast("long").alias("size")
        sizes = materialize(
            self._documents.select("doc_id", queue_key, word_count), "document-sizes"
        )

        totals = sizes.groupBy("queue").agg(F.sum("size").alias("source_size"))
        weights = (
            weights.filter(F.col("weight") > 0)
            .groupBy(queue_key)
            .agg(F.max("weight").cast("double").alias("weight"))
        )
        sources = materialize(
            totals.join(weights, "queue", "left").fillna({"weight": 0.0}),
            "source-sizes",
        )
        self.budget = budget_ratio * (sources.agg(F.sum("source_size")).first()[0] or 0)
        self._sized = sizes.join(
            materialize_lookup(
                _with_word_targets(sources, self.budget, max_epochs), "source-targets"
            ),
            "queue",
        )
        self._schedule = _take_within_budget(
            _with_finish_times(self._sized, max_epochs, seed), self.budget
        )

    def schedule(self) -> DataFrame:
        """Return one row per sampled copy, with its 1-based `position`, `doc_id`, `epoch` and `finish_time`."""
        return self._schedule.select(
            "position", "doc_id", "queue.source", "epoch", "size", "finish_time"
        )

    def usage(self) -> DataFrame:
        """Return each document's `size`, its source's size and `target`, the words `taken` and its `copies`."""
        with_copies = self._sized.join(self._copies(), "doc_id", "left").fillna(
            {"copies": 0}
        )
        sampled_words = (F.col("copies") * F.col("size")).alias("taken")
        return with_copies.select(
            "doc_id",
            "size",
            "source_size",
            "target",
            sampled_words,
            "copies",
            "queue.source",
        )

    def documents(self) -> DataFrame:
        """Return the sampled documents with all their columns, one row per copy, in no guaranteed order."""
        packed = self._documents.select("doc_id", F.struct("*").alias("row"))
        sampled = packed.join(materialize_lookup(self._copies(), "copies"), "doc_id")
        return sampled.select("row", F.explode(F.sequence(F.lit(1), "copies"))).select(
            "row.*"
        )

    def _copies(self) -> DataFrame:
        return self._schedule.groupBy("doc_id").agg(F.count("*").alias("copies"))


def _with_word_targets(sources: DataFrame, budget: float, max_epochs: int) -> DataFrame:
    """Compute targets by water-filling: raise the words per unit weight until uncapped sources use up the budget."""
    capacity = F.col("source_size") * max_epochs
    weight = F.col("weight")
    words_per_weight, prev_n_capped = 0.0, -1
    while True:
        is_capped = capacity <= weight * words_per_weight
        n_capped, capped_words, uncapped_weight = sources.agg(
            F.count_if(is_capped),
            F.sum(F.when(is_capped, capacity)),
            F.sum(F.when(~is_capped, weight)),
        ).first()
        if n_capped <= prev_n_capped or not uncapped_weight:
            return sources.select(
                "queue",
                "source_size",
                F.least(capacity, weight * words_per_weight).alias("target"),
            )
        words_per_weight = (budget - (capped_words or 0)) / uncapped_weight
        prev_n_capped = n_capped


def _with_finish_times(doc_sizes: DataFrame, max_epochs: int, seed: int) -> DataFrame:
    """Return one row per eligible document and epoch, with its virtual finish time. Each epoch is reshuffled."""
    eligible = doc_sizes.filter((F.col("size") > 0) & (F.col("target") > 0))
    doc_epochs = eligible.withColumn(
        "epoch", F.explode(F.sequence(F.lit(1), F.lit(max_epochs)))
    )
    shuffle_order = ["epoch", F.xxhash64(F.lit(seed), "epoch", "doc_id"), "doc_id"]
    served = with_running_totals(
        doc_epochs, {"served": F.col("size")}, order=shuffle_order, by=["queue"]
    )
    return served.select(
        "doc_id",
        "queue",
        "epoch",
        "size",
        (F.col("served") / F.col("target")).alias("finish_time"),
    )


def _take_within_budget(candidates: DataFrame, budget: float) -> DataFrame:
    totals = {"position": F.lit(1), "words_so_far": F.col("size")}
    merged = with_running_totals(
        candidates, totals, order=["finish_time", "doc_id", "epoch"]
    )
    return merged.filter(F.col("words_so_far") <= budget)
