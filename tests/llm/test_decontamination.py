from __future__ import annotations

import math
import random
from collections import Counter

import pytest
from pyspark.sql import functions as F

from tallyhouse.llm.decontamination import (
    LeakSearchConfig,
    contamination_report,
    drop_contaminated,
    find_leaks,
)
from tallyhouse.llm.simhash import HammingIndex, with_fingerprints
from tests.llm.corpus import (
    collect_by_id,
    documents,
    apply_random_edits,
    frame,
    generate_words,
    with_conflicting_columns,
)

ITEMS_SCHEMA = "item_id long, text string"


def signed(bits: int) -> int:
    return bits - (bits >> 63 << 64)


def brute_force_leaks(
    texts: list[list[str]], items: list[list[str]]
) -> dict[tuple[int, int], float]:
    """Return the maximum similarity of each leaked (doc_id, item_id) pair by scoring every window against every item."""

    def shingles(words: list[str]) -> set[tuple]:
        return set(zip(words, words[1:], words[2:]))

    counts = Counter(shingle for item in items for shingle in shingles(item))
    weights = {
        shingle: math.ceil(math.log1p(len(items) / count) * 1_000_000)
        for shingle, count in counts.items()
    }
    max_similarity = {}
    for item_id, item in enumerate(items):
        item_shingles, window_size = shingles(item), len(item) + 2 * (
            len(item) // 8 + 1
        )
        for doc_id, words in enumerate(texts):
            overlaps = (
                sum(
                    map(
                        weights.get,
                        item_shingles & shingles(words[i : i + window_size]),
                    )
                )
                for i in range(len(words))
            )
            max_similarity[doc_id, item_id] = max(overlaps, default=0) / sum(
                map(weights.get, item_shingles)
            )
    return {
        pair: similarity
        for pair, similarity in max_similarity.items()
        if similarity >= 0.6
    }


@pytest.mark.parametrize("widest", [1, 5, 41, 63])
def test_fingerprints_match_bitwise_majority_vote(spark, widest):
    rng = random.Random(widest)
    rows = [
        ([signed(rng.getrandbits(64)) for _ in range(70)], rng.randint(0, 7), width)
        for width in range(1, widest + 1, 2)
    ]
    windows_df = frame(
        spark, "hashes array<long>, start int, width int", rows
    ).repartition(1)
    for hashes, start, width, fingerprint in with_fingerprints(
        windows_df, widest
    ).collect():
        votes = [
            sum(value >> bit & 1 for value in hashes[start : start + width])
            for bit in range(64)
        ]
        assert fingerprint == signed(
            sum((2 * count > width) << bit for bit, count in enumerate(votes))
        )


@pytest.mark.parametrize(
    "index",
    [HammingIndex(), HammingIndex(0, 4), HammingIndex(3, 4), HammingIndex(7, 3)],
)
def test_index_matches_each_fingerprint_within_radius_exactly_once(spark, index):
    rng = random.Random(index.radius)
    originals = [rng.getrandbits(64) for _ in range(400)]
    perturbed = [
        bits ^ sum(1 << bit for bit in rng.sample(range(64), index.radius))
        for bits in originals
    ]
    indexed_df, query_df = (
        frame(spark, "id long, fingerprint long", list(enumerate(map(signed, side))))
        for side in (originals, perturbed)
    )
    probes_df = query_df.select(
        "*", F.posexplode(index.probe_keys(F.col("fingerprint"))).alias("block", "key")
    )
    matches_df = probes_df.join(
        index.listed(indexed_df).withColumnRenamed("fingerprint", "other"),
        ["id", "key"],
    )
    first_matches_df = matches_df.filter(
        index.is_first_meeting(F.col("block"), F.expr("fingerprint ^ other"))
    )
    assert sorted(row.id for row in first_matches_df.collect()) == list(
        range(len(originals))
    )


def test_multi_pass_search_finds_verbatim_items_of_any_length_at_any_offset(big_spark):
    rng = random.Random(1)
    items = [
        generate_words(rng, length)
        for length in (6, 8, 9, 13, 14, 19, 20, 27, 28, 37, 38, 53, 54, 83, 84, 300)
    ]
    rows = [(-i, " ".join(generate_words(rng, 400))) for i in range(1, 40)]
    expected = []
    for item_id, item in enumerate(items):
        for offset in range(23):
            copy = ",\n".join(item).upper() if offset % 2 else " ".join(item)
            rows.append(
                (
                    len(rows),
                    " ".join(
                        [
                            *generate_words(rng, offset),
                            copy,
                            *generate_words(rng, offset % 3 * 20),
                        ]
                    ),
                )
            )
            expected.append((len(rows) - 1, item_id, 1.0))
    benchmark_df = frame(
        big_spark,
        ITEMS_SCHEMA,
        [(item_id, " ".join(item)) for item_id, item in enumerate(items)],
    )
    config = LeakSearchConfig(max_index_rows=100)
    leaks_df = find_leaks(documents(big_spark, rows), benchmark_df, config)
    assert (
        sorted(leaks_df.select("doc_id", "item_id", "similarity").collect()) == expected
    )


def test_scores_edited_copies_and_ignores_reordered_words_and_shared_templates(spark):
    rng = random.Random(2)
    items, template = [generate_words(rng, 45) for _ in range(60)], generate_words(
        rng, 30
    )
    rows = [
        (n, " ".join([*generate_words(rng, n), *item[:20], "changed", *item[21:]]))
        for n, item in enumerate(items)
    ]
    rows += [(100 + n, " ".join(reversed(item))) for n, item in enumerate(items)]
    rows.append((200, " ".join([*template, *generate_words(rng, 30)])))
    items += [template + generate_words(rng, 8) for _ in range(40)]
    benchmark_df = frame(
        spark,
        ITEMS_SCHEMA,
        [(item_id, " ".join(item)) for item_id, item in enumerate(items)],
    )
    leaks = find_leaks(documents(spark, rows), benchmark_df).collect()
    assert len(leaks) >= 54
    assert all(
        row.doc_id == row.item_id
        and math.isclose(row.similarity, 40 / 43, abs_tol=0.02)
        for row in leaks
    )


def test_truncated_and_edited_copies_match_brute_force_at_every_offset(spark):
    rng = random.Random(5)
    items = [generate_words(rng, length) for length in (6, 15, 27, 37, 59, 120)]
    items += [items[3][:20] + generate_words(rng, 10), generate_words(rng, 5) * 4]
    texts = []
    # Synthetic copies: truncated, edited, split by inserted words, and with their halves swapped.
    for item in items:
        for offset in range(23):
            n_kept = round(len(item) * rng.choice((0.6, 0.65, 0.7, 0.75)))
            midpoint = len(item) // 2
            start = rng.randint(0, len(item) - n_kept)
            copies = [
                item[start : start + n_kept],
                apply_random_edits(rng, item, len(item) // 7 + 1),
            ]
            copies += [
                item[:midpoint] + generate_words(rng, offset) + item[midpoint:],
                item[midpoint:] + item[:midpoint],
            ]
            texts += [
                generate_words(rng, offset)
                + copy
                + generate_words(rng, offset % 3 * 10)
                for copy in copies
            ]
    doc_rows, benchmark_rows = (
        list(enumerate(map(" ".join, side))) for side in (texts, items)
    )
    leaks = find_leaks(
        documents(spark, doc_rows), frame(spark, ITEMS_SCHEMA, benchmark_rows)
    ).collect()
    expected = brute_force_leaks(texts, items)
    assert len(leaks) == len(expected)
    assert {(row.doc_id, row.item_id): row.similarity for row in leaks} == expected


def test_leak_must_fall_within_one_window_of_one_text(spark):
    rng = random.Random(6)
    item = generate_words(rng, 40)
    filler = generate_words(rng, 60)
    rows = [
        (1, item[:20]),
        (1, filler[:20] + item[20:]),
        (2, item[:20] + filler + item[20:]),
        (3, item[:20] * 3),
    ]
    rows += [(4, filler + item + filler + item)] * 2 + [(None, filler[:7] + item)]
    docs_df = documents(spark, [(doc_id, " ".join(words)) for doc_id, words in rows])
    leaks_df = find_leaks(docs_df, frame(spark, ITEMS_SCHEMA, [(9, " ".join(item))]))
    assert collect_by_id(leaks_df) == {4: (4, 9, 1.0, 60), None: (None, 9, 1.0, 7)}


def test_handles_nulls_duplicates_ties_and_very_long_text(spark):
    rng = random.Random(3)
    item = " ".join(generate_words(rng, 30))
    long_text = " ".join(generate_words(rng, 150_000))
    benchmark_df = frame(
        spark,
        ITEMS_SCHEMA,
        [(5, item), (5, item), (4, item.title()), (6, None), (7, ""), (8, "of the")],
    )
    rows = [
        (1, f"{long_text} {item}"),
        (2, item),
        (2, item),
        (3, None),
        (4, ""),
        (5, "of the"),
        (None, item),
    ]
    docs_df = with_conflicting_columns(documents(spark, rows))
    report = collect_by_id(
        contamination_report(docs_df, with_conflicting_columns(benchmark_df))
    )
    contaminated = {
        n: (n, True, 2 + (" of the " in f" {text} "), 4, 1.0) for n, text in rows[:2]
    }
    assert report == contaminated | {5: (5, True, 1, 8, 1.0)} | {
        n: (n, False, 0, None, 0.0) for n in (3, 4)
    }
    clean_df = drop_contaminated(docs_df, benchmark_df)
    assert clean_df.columns == docs_df.columns
    assert sorted(collect_by_id(clean_df)) == [3, 4]


def test_short_items_require_exact_word_sequence_match(spark):
    # Synthetic questions and texts.
    items = [
        "Zorblat",
        "Define quonk",
        "Who built Varn?",
        "How deep is Olm?",
        "Where does the Ilse end?",
        "山多高，水多深？",
        "?",
    ]
    texts = [*items, *(f"First this: {item.upper()} - then that" for item in items)]
    texts += [
        "Zorblats",
        "quonk define",
        "Who built old Varn?",
        "How deep is it?",
        "Where does the Ilse go?",
        "山多高",
    ]
    leaks_df = find_leaks(
        documents(spark, list(enumerate(texts))),
        frame(spark, ITEMS_SCHEMA, list(enumerate(items))),
    )
    assert sorted(leaks_df.collect()) == [
        (base_id + n, n, 1.0, offset)
        for base_id, offset in ((0, 0), (7, 2))
        for n in range(6)
    ]


def test_empty_benchmark_drops_no_documents(spark):
    assert (
        drop_contaminated(
            documents(spark, [(1, "some text")]), frame(spark, ITEMS_SCHEMA, [])
        ).count()
        == 1
    )


def test_detects_excerpt_of_very_long_item(spark):
    item = generate_words(random.Random(4), 100_000)
    docs_df = documents(
        spark,
        [
            (1, " ".join(item[70_000:70_250])),
            (2, " ".join(item)),
            (3, " ".join(item[:30])),
        ],
    )
    leaks_df = find_leaks(docs_df, frame(spark, ITEMS_SCHEMA, [(1, " ".join(item))]))
    assert sorted(leaks_df.select("doc_id", "similarity").collect()) == [
        (1, 1.0),
        (2, 1.0),
    ]
