from __future__ import annotations

import random
from collections import defaultdict
from fractions import Fraction
from itertools import combinations

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tallyhouse.llm.batches import lengths_to_offsets
from tallyhouse.llm.jaccard_join import JaccardJoin, drop_near_duplicates
from tallyhouse.llm.partenum import PartEnum
from tallyhouse.llm.shingles import ShingleSets
from tests.llm.corpus import (
    collect_by_id,
    documents,
    apply_random_edits,
    generate_words,
    with_conflicting_columns,
    split_words,
)
from tests.metering import task_meter


def shingles(text: str | None, width: int) -> set[tuple]:
    words = [word.encode().lower() for word in split_words(text)]
    return {
        tuple(words[i : i + width])
        for i in range(max(len(words) - width + 1, bool(words)))
    }


def brute_force_jaccard_join(
    rows: list[tuple], width: int, threshold: Fraction
) -> tuple[set, dict]:
    sets = {doc_id: shingles(text, width) for doc_id, text in rows}
    pairs = combinations(sorted(doc_id for doc_id in sets if sets[doc_id]), 2)
    links = {
        (a, b)
        for a, b in pairs
        if len(sets[a] & sets[b]) >= threshold * len(sets[a] | sets[b])
    }
    components = {doc_id: {doc_id} for doc_id in sets}
    for a, b in links:
        if components[a] is not components[b]:
            merged = components[a] | components[b]
            components.update(dict.fromkeys(merged, merged))
    return links, {doc_id: min(component) for doc_id, component in components.items()}


def generate_duplicate_clusters(seed: int) -> list[tuple]:
    """Generate (doc_id, text) rows with exact and near duplicates of varying length.

    Includes one large cluster, a chain of successive edits and texts that share a passage.
    """
    rng = random.Random(seed)
    texts = [None, "", " \n", "One", "one", "É x", "é x"]
    for length, cluster_size in [
        (3, 4),
        (9, 6),
        (25, 8),
        (60, 120),
        (170, 12),
        (1500, 5),
    ]:
        original = generate_words(rng, length)
        texts += (
            " ".join(
                apply_random_edits(rng, original, rng.randint(0, 1 + length // 25))
            )
            for _ in range(cluster_size)
        )
    revision = generate_words(rng, 80)
    shared_passage = generate_words(rng, 60)
    for _ in range(25):
        revision = apply_random_edits(rng, revision, 1)
        texts += [
            " ".join(revision),
            " ".join(shared_passage + generate_words(rng, rng.randint(0, 40))),
        ]
    return list(zip(rng.sample(range(-1000, 1000), len(texts)), texts))


@given(
    st.lists(st.none() | st.text("aAbÉé \t\n\x0b\x1c\xa0", max_size=25), max_size=6),
    st.integers(1, 5),
)
@settings(deadline=None)
def test_hashing_preserves_shingle_set_intersection_sizes(texts, width):
    sets = ShingleSets.of_texts(pa.array(texts, pa.string()), width)
    hashed = [
        set(sets.take(np.array([row])).hashes.tolist()) for row in range(len(texts))
    ]
    unhashed = [shingles(text, width) for text in texts]
    assert sets.sizes.tolist() == list(map(len, unhashed))
    assert [len(a & b) for a in hashed for b in hashed] == [
        len(a & b) for a in unhashed for b in unhashed
    ]


@given(
    st.integers(1, 700),
    st.sampled_from([50, 80, 85, 95, 100]),
    st.floats(0, 1),
    st.booleans(),
    st.integers(0, 999),
)
@settings(deadline=None, max_examples=400)
def test_sets_at_threshold_share_enough_signatures_to_be_candidates(
    n_shared, percent, split_ratio, is_evenly_spaced, seed
):
    threshold = Fraction(percent, 100)
    rng = np.random.default_rng(seed)
    n_different = int(n_shared / threshold) - n_shared
    shared, different = np.split(
        rng.integers(0, 2**64, n_shared + n_different, np.uint64), [n_shared]
    )
    if is_evenly_spaced:
        # Worst case: evenly spaced differences cause mismatches in the most partitions.
        different = rng.permutation(
            np.array([2**64 * n // n_different for n in range(n_different)], np.uint64)
        )
    pair = [
        np.sort(np.concatenate([shared, exclusive]))
        for exclusive in np.split(different, [int(split_ratio * n_different)])
    ]
    sets = ShingleSets(np.concatenate(pair), lengths_to_offsets(list(map(len, pair))))
    assert any(
        len(
            np.intersect1d(band.values[band.owners == 0], band.values[band.owners == 1])
        )
        > band.spare
        for band in PartEnum(threshold).signatures(sets)
    )


def test_signature_collisions_are_rare_for_unrelated_texts():
    rng = random.Random(3)
    signature_counts = defaultdict(int)
    sets = ShingleSets.of_texts(
        pa.array(
            [" ".join(generate_words(rng, rng.randint(5, 300))) for _ in range(500)]
        ),
        5,
    )
    for band in PartEnum(Fraction(4, 5)).signatures(sets):
        for signature in band.values.tolist():
            signature_counts[signature] += 1
    assert (
        sum(count > 1 for count in signature_counts.values())
        < len(signature_counts) / 1000
    )


@pytest.mark.parametrize("width, percent, block_sets", [(4, 85, 1024), (5, 80, 8)])
def test_links_and_components_match_brute_force(big_spark, width, percent, block_sets):
    rows = generate_duplicate_clusters(seed=width)
    links, components = brute_force_jaccard_join(rows, width, Fraction(percent, 100))
    join = JaccardJoin(documents(big_spark, rows), width, percent / 100, block_sets)
    actual = collect_by_id(join.components())
    assert {doc_id: row.component_id for doc_id, row in actual.items()} == components
    assert all(
        actual[doc_id].n_shingles == len(shingles(text, width)) for doc_id, text in rows
    )
    representatives = {row.representative_id for row in join.membership().collect()}
    assert sorted(join.links().collect()) == sorted(
        link for link in links if representatives.issuperset(link)
    )


def test_shuffle_size_scales_linearly_when_texts_share_a_template(big_spark):
    def count_shuffled_rows(n_texts: int) -> int:
        rng = random.Random(1)
        template = generate_words(rng, 80)
        texts = [
            template + generate_words(rng, rng.randint(14, 18)) for _ in range(n_texts)
        ]
        rows = list(
            enumerate(map(" ".join, texts + [words[:-1] for words in texts[::10]]))
        )
        with task_meter(big_spark) as metrics:
            components_df = JaccardJoin(
                documents(big_spark, rows), block_sets=2
            ).components()
            assert (
                components_df.filter("doc_id != component_id").count() == n_texts // 10
            )
        return metrics["shuffled"]

    assert count_shuffled_rows(1600) < 4.4 * count_shuffled_rows(400)


def test_drop_near_duplicates_keeps_smallest_id_all_columns_and_empty_texts(spark):
    text = " ".join(generate_words(random.Random(5), 200_000))
    rows = [
        (4, text),
        (2, f"{text} more"),
        (2, f"{text} more"),
        (None, text),
        (7, None),
        (8, None),
        (9, ""),
    ]
    docs_df = with_conflicting_columns(documents(spark, rows))
    deduplicated_df = drop_near_duplicates(docs_df)
    assert deduplicated_df.columns == docs_df.columns
    assert sorted(collect_by_id(deduplicated_df.select("doc_id"))) == [2, 7, 8, 9]
