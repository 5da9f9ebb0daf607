from __future__ import annotations

import random
from collections import Counter

import pytest

from tallyhouse.llm.mixing import FairMix, cyclic_weights
from tests.llm.corpus import collect_by_id, documents, frame, with_conflicting_columns

WEIGHTS_SCHEMA = "source string, weight double"
SOURCE_SIZES = {"B": 6000, "a": 3000, "é": 500, None: 2500}
# The budget is 18,000 words, but "é" is capped at 1,000. Redistributing its shortfall also exhausts
# the null source, and the remaining 12,000 words are split 3:1.
TARGET_SIZES = {"B": 9000, "a": 3000, "é": 1000, None: 5000}
MAX_DOC_LENGTH = 19


@pytest.fixture(scope="module")
def corpus(spark):
    session = spark.newSession()
    session.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    rng = random.Random(1)
    rows = [(-1, None, "a"), (-2, " ", "a")]
    for source, n_words in SOURCE_SIZES.items():
        for _ in range(n_words // 20):
            size = rng.randint(1, MAX_DOC_LENGTH)
            rows += [
                (len(rows), "w\t" * size, source),
                (len(rows) + 1, "w\n" * (20 - size), source),
            ]
    return documents(session, rows)


@pytest.fixture(scope="module")
def mix(corpus):
    return FairMix(
        corpus, cyclic_weights(corpus, (3, 1, 2)), budget_ratio=1.5, max_epochs=2
    )


def test_source_usage_is_close_to_redistributed_targets(mix):
    usage = mix.usage().collect()
    assert {row.source: row.source_size for row in usage} == SOURCE_SIZES
    assert {row.source: row.target for row in usage} == pytest.approx(TARGET_SIZES)
    assert all(row.taken == row.copies * row.size and row.copies <= 2 for row in usage)
    for source, target in TARGET_SIZES.items():
        source_rows = [row for row in usage if row.source == source and row.size]
        assert abs(sum(row.taken for row in source_rows) - target) <= 2 * MAX_DOC_LENGTH
        assert (
            max(row.copies for row in source_rows)
            - min(row.copies for row in source_rows)
            <= 1
        )


def test_schedule_is_fair_at_every_position_and_stops_at_budget(mix):
    schedule = sorted(mix.schedule().collect())
    words_by_source = Counter()
    assert [row.position for row in schedule] == list(range(1, len(schedule) + 1))
    assert [row.finish_time for row in schedule] == sorted(
        row.finish_time for row in schedule
    )
    for row in schedule:
        words_by_source[row.source] += row.size
        assert row.finish_time == pytest.approx(
            words_by_source[row.source] / TARGET_SIZES[row.source]
        )
        assert all(
            words_by_source[source]
            > min(row.finish_time, 1) * TARGET_SIZES[source] - MAX_DOC_LENGTH - 1
            for source in TARGET_SIZES
        )
    assert 18_000 - MAX_DOC_LENGTH < words_by_source.total() <= 18_000


def test_mix_depends_on_seed_but_not_on_partitioning(corpus, mix):
    def collect_schedule(seed: int) -> list:
        repartitioned_mix = FairMix(
            corpus.repartition(3), cyclic_weights(corpus, (3, 1, 2)), 1.5, 2, seed
        )
        return sorted(repartitioned_mix.schedule().collect())

    assert (
        collect_schedule(0) == sorted(mix.schedule().collect()) != collect_schedule(1)
    )


def test_handles_nulls_duplicates_unweighted_sources_and_oversized_budget(spark):
    rows = [
        *[(1, "a b", "x")] * 2,
        (None, "c", "x"),
        (2, None, "x"),
        (3, "d " * 300_000, None),
        (4, "e", "y"),
    ]
    docs_df = with_conflicting_columns(documents(spark, rows))
    mix = FairMix(
        docs_df,
        frame(
            spark, WEIGHTS_SCHEMA, [("x", 1.0), (None, 2.0), ("y", None), ("z", 5.0)]
        ),
        9.0,
        3,
    )
    assert {
        doc_id: row.copies for doc_id, row in collect_by_id(mix.usage()).items()
    } == {1: 3, 2: 0, 3: 3, 4: 0}
    mixed_df = mix.documents()
    assert mixed_df.dtypes == docs_df.dtypes
    assert sorted(row.doc_id for row in mixed_df.select("doc_id").collect()) == [
        1,
        1,
        1,
        3,
        3,
        3,
    ]
