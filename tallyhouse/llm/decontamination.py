"""Finding benchmark items that have leaked into training documents, with built-in functions only.

An item is a set of shingles, weighted by their rarity among the items. Its heaviest shingles are anchors: so many
that the others together stay under the threshold. Every leak therefore holds an anchor, however it was shortened or
edited. Documents are looked up at every word, and where one has an anchor, all its passages are weighed exactly.

The texts are never shuffled, only the places of the shingles that they share with the benchmark. They stream past a
broadcast index; a benchmark too large for that takes several passes.
"""

from __future__ import annotations

from collections.abc import Iterable
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tallyhouse.llm.expressions import bind_once, indices, terms, text_or_empty
from tallyhouse.llm.frames import deduplicate_by_id, with_running_totals, exclude_ids
from tallyhouse.sources.scratch import materialize

# Weights are whole numbers, so that their sums do not depend on any order.
WEIGHT_SCALE = 1_000_000
MAX_PASSAGE_WORDS = 120


@dataclass(frozen=True)
class LeakSearchConfig:
    """What counts as a leak, and how it is looked for.

    A passage is a leak if it holds `threshold` of the weight of an item's shingles of `shingle_words`. Items under
    `min_item_words` are a single shingle, and leak only whole. Those over `MAX_PASSAGE_WORDS` are cut into equal
    parts, any of which is a leak. One pass broadcasts at most `max_index_rows`, plus those of one such part.

    A passage is as long as the item, plus an eighth of that and one word on each side for what a copy has gained.
    """

    shingle_words: int = 3
    threshold: float = 0.6
    min_item_words: int = 6
    max_index_rows: int = 2_000_000

    def __post_init__(self) -> None:
        if self.min_item_words < max(self.shingle_words, 2):
            raise ValueError("An item must be at least two words and one shingle long")

    @property
    def shingle_widths(self) -> list[int]:
        return sorted({*range(1, self.min_item_words), self.shingle_words})


def find_leaks(
    documents: DataFrame,
    benchmark: DataFrame,
    search: LeakSearchConfig = LeakSearchConfig(),
) -> DataFrame:
    """One row per document (`doc_id`, `text`) and item (`item_id`, `text`) that it holds.

    Returns `doc_id`, `item_id`, the best passage's `similarity` and its `word_offset` (the first on a tie). Words
    are runs of letters and digits, so case, punctuation and spacing do not matter. Null and empty texts match
    nothing, texts of any length are searched in full, repeated rows count once and other columns are ignored. A null
    id is reported as it is. If either table is empty, there is no leak.
    """
    items = materialize(_prepare_benchmark_items(benchmark, search), "benchmark-items")
    passages = _assign_passes(items.drop("item_id").dropDuplicates(["passage"]), search)
    shingles = materialize(_weighted_shingles(passages, search), "benchmark-shingles")
    # The digest keeps apart different texts under one id.
    texts = _with_words(
        documents,
        F.struct("doc_id", F.xxhash64("text").alias("digest")).alias("document"),
    )

    passes = shingles.groupBy("pass").agg(F.collect_set("width")).collect()
    found = [
        materialize(
            _run_search_pass(
                texts, shingles.filter(F.col("pass") == number), widths, search
            ),
            "leaks",
        )
        for number, widths in passes or [(0, [1])]
    ]
    leaks = reduce(DataFrame.unionByName, found).join(
        items.select("passage", "item_id").distinct(), "passage"
    )
    return leaks.groupBy("doc_id", "item_id").agg(
        F.max("similarity").alias("similarity"),
        F.min_by("word_offset", F.struct(-F.col("similarity"), "word_offset")).alias(
            "word_offset"
        ),
    )


def contamination_report(
    documents: DataFrame,
    benchmark: DataFrame,
    search: LeakSearchConfig = LeakSearchConfig(),
) -> DataFrame:
    """One row per `doc_id` that is not null: whether it is `contaminated`, by how many items, and the closest one."""
    leaks = (
        find_leaks(documents, benchmark, search)
        .groupBy("doc_id")
        .agg(
            F.count("*").alias("n_items"),
            F.min_by("item_id", F.struct(-F.col("similarity"), "item_id")).alias(
                "item_id"
            ),
            F.max("similarity").alias("similarity"),
        )
    )
    report = (
        documents.select("doc_id").dropna().distinct().join(leaks, "doc_id", "left")
    )
    report = report.fillna({"n_items": 0, "similarity": 0.0})
    return report.select(
        "doc_id",
        (F.col("n_items") > 0).alias("contaminated"),
        "n_items",
        "item_id",
        "similarity",
    )


def drop_contaminated(
    documents: DataFrame,
    benchmark: DataFrame,
    search: LeakSearchConfig = LeakSearchConfig(),
) -> DataFrame:
    """The documents without a leak, with all their columns. Rows without an id go, and a repeated id stays once."""
    documents = deduplicate_by_id(documents)
    return exclude_ids(documents, find_leaks(documents, benchmark, search))


def _with_words(rows: DataFrame, key: str | Column) -> DataFrame:
    return rows.select(key, terms(F.lower(text_or_empty())).alias("words"))


def _prepare_benchmark_items(
    benchmark: DataFrame, search: LeakSearchConfig
) -> DataFrame:
    """Items, or their parts, with their words and shingle `width`. Those of the same words are one `passage`."""

    def parts(words: Column) -> Column:
        count = F.ceil(F.size(words) / MAX_PASSAGE_WORDS).cast("int")

        def start(part: Column) -> Column:
            return (part.cast("long") * F.size(words) / count).cast("int")

        return F.transform(
            indices(count),
            lambda part: F.slice(words, start(part) + 1, start(part + 1) - start(part)),
        )

    items = _with_words(benchmark, "item_id")
    items = items.withColumn(
        "words", F.explode(bind_once(F.col("words"), parts))
    ).withColumn("length", F.size("words"))
    width = F.when(F.col("length") < search.min_item_words, F.col("length")).otherwise(
        search.shingle_words
    )
    return items.withColumns({"passage": F.xxhash64("words"), "width": width})


def _assign_passes(passages: DataFrame, search: LeakSearchConfig) -> DataFrame:
    index_rows = (F.col("length") - F.col("width") + 1).cast("long")
    counted = with_running_totals(
        passages, {"rows_so_far": index_rows}, order=["length", "passage"]
    )
    return counted.withColumn(
        "pass", F.floor((F.col("rows_so_far") - index_rows) / search.max_index_rows)
    )


def _weighted_shingles(passages: DataFrame, search: LeakSearchConfig) -> DataFrame:
    """Each passage's distinct shingles, with their first `offset`, their `weight` and the passage's `whole` weight.

    The weight is the inverse frequency among the passages, so a shared template weighs little.
    """
    placed = passages.select(
        "*",
        F.posexplode(_shingle_hashes(search.shingle_widths)).alias("offset", "shingle"),
    )
    letters = F.length(
        F.array_join(F.slice("words", F.col("offset") + 1, F.col("width")), "")
    )
    shingles = placed.groupBy("pass", "passage", "length", "width", "shingle").agg(
        F.min("offset").alias("offset"), F.min(letters).alias("letters")
    )
    weight = F.ceil(F.log1p(passages.count() / F.count("*")) * WEIGHT_SCALE)
    weighted = shingles.join(
        shingles.groupBy("shingle").agg(weight.alias("weight")), "shingle"
    )

    passage = Window.partitionBy("passage")
    whole = F.sum("weight").over(passage)
    # Any order finds every leak. This one makes anchors of long words, which few documents have by chance.
    so_far = F.sum("weight").over(passage.orderBy("weight", "letters", "shingle"))
    return weighted.withColumns(
        {"whole": whole, "is_anchor": so_far / whole >= search.threshold}
    ).drop("letters")


def _shingle_hashes(widths: Iterable[int]) -> Column:
    """A hash of every run of `width` `words`, the row's width being one of those given.

    Words are fetched one by one, because a slice within a lambda would copy the whole text each time.
    """

    def runs(words: Column, width: int) -> Column:
        starts = indices(F.size(words) - width + 1)
        return F.transform(
            starts,
            lambda at: F.xxhash64(*(F.get(words, at + step) for step in range(width))),
        )

    def of_own_width(words: Column) -> Column:
        return F.coalesce(
            *(F.when(F.col("width") == width, runs(words, width)) for width in widths)
        )

    return bind_once(F.col("words"), of_own_width)


def _run_search_pass(
    texts: DataFrame, shingles: DataFrame, widths: list[int], search: LeakSearchConfig
) -> DataFrame:
    """One pass over the corpus. Everything broadcast here is within the bound of a pass."""
    texts = texts.withColumn("width", F.explode(F.lit(widths)))
    everywhere = texts.select(
        "document", F.posexplode(_shingle_hashes(widths)).alias("position", "shingle")
    )
    hits = materialize(
        everywhere.join(
            F.broadcast(shingles.select("shingle")), "shingle", "left_semi"
        ),
        "shingle-hits",
    )

    anchors = shingles.filter("is_anchor").select("shingle", "passage")
    candidates = (
        hits.join(F.broadcast(anchors), "shingle")
        .select("document", "passage")
        .distinct()
    )
    shared = candidates.join(F.broadcast(shingles), "passage").join(
        hits, ["document", "shingle"]
    )
    return _score_spans(shared).filter(F.col("similarity") >= search.threshold)


def _score_spans(shared: DataFrame) -> DataFrame:
    """Weigh the span that starts at each shared shingle. No span that starts elsewhere holds more than the next such.

    As a span slides along a document, a shingle's weight comes in when its end reaches the shingle, and goes when
    its start has passed it. A repeated shingle comes in only once its previous occurrence has gone.
    """
    position = F.col("position")
    length = F.col("length")
    weight = F.col("weight")
    margin = (length / 8).cast("int") + 1
    pair = Window.partitionBy("document", "passage")
    previous = F.lag("position").over(
        Window.partitionBy("document", "passage", "shingle").orderBy("position")
    )
    first_start = F.greatest(
        position + F.col("width") - (length + 2 * margin), previous + 1
    )
    steps = F.array(
        F.struct(first_start.alias("start"), weight.alias("change")),
        F.struct(position.alias("start"), (-weight).alias("change")),
    )
    held = F.sum("change").over(
        pair.orderBy("start", F.desc("change")).rowsBetween(
            Window.unboundedPreceding, -1
        )
    )

    occurrences = shared.withColumn("steps", steps).withColumn(
        "is_copy", previous.eqNullSafe(position)
    )
    swept = occurrences.filter(~F.col("is_copy")).select("*", F.inline("steps"))
    weighed = swept.withColumn("similarity", held / F.col("whole")).filter(
        F.col("change") < 0
    )
    word_offset = F.greatest(position - F.col("offset"), F.lit(0))
    return weighed.select(
        "document.doc_id", "passage", word_offset.alias("word_offset"), "similarity"
    )
