"""Tests for the compression classifier. Low-quality examples are generated by corrupting synthetic text."""

from __future__ import annotations

import random

import pyarrow as pa
import pytest

from tallyhouse.llm.compression_classifier import CompressionClassifier
from tests.llm.corpus import (
    collect_by_id,
    documents,
    frame,
    generate_words,
    with_conflicting_columns,
)

LABELS_SCHEMA = "doc_id long, quality int"


def generate_text(seed: int, num_words: int | None = None) -> str:
    """Generate deterministic text. Seeds divisible by 4 produce one of two kinds of low-quality text."""
    rng = random.Random(seed)
    words = generate_words(rng, num_words or rng.randint(30, 300))
    return (
        " ".join(words)
        if seed % 4
        else " | ".join(words) if seed % 8 else "!! ".join(words).upper()
    )


@pytest.fixture(scope="module")
def corpus(spark):
    return documents(spark, [(doc_id, generate_text(doc_id)) for doc_id in range(400)])


@pytest.fixture(scope="module")
def classifier(spark, corpus):
    labels_df = frame(
        spark, LABELS_SCHEMA, [(doc_id, int(doc_id % 4 > 0)) for doc_id in range(200)]
    )
    return CompressionClassifier.fit(corpus, labels_df, examples_per_class=60)


def test_classifies_held_out_texts_with_high_accuracy_and_low_brier_score(
    classifier, corpus
):
    scores = classifier.score(corpus.filter("doc_id >= 200")).collect()
    assert sum(row.predicted == (row.doc_id % 4 > 0) for row in scores) >= 196
    assert sum((row.score - (row.doc_id % 4 > 0)) ** 2 for row in scores) / 200 < 0.03


def test_long_text_score_reflects_whole_document(classifier):
    good_text = generate_text(1001, 100_000)
    junk_text = generate_text(1004, 100_000)
    mostly_good_score, mostly_junk_score = classifier.probabilities(
        pa.array([junk_text[:20_000] + good_text, good_text[:20_000] + junk_text])
    )
    assert mostly_junk_score < 0.5 < mostly_good_score


def test_fit_ignores_invalid_labels_duplicates_and_row_order(spark, corpus, classifier):
    rows = [(doc_id, int(doc_id % 4 > 0)) for doc_id in reversed(range(200))]
    labels_df = frame(
        spark,
        LABELS_SCHEMA,
        [*rows, *rows, (300, None), (301, 0), (301, 1), (302, 7), (None, 0), (9999, 0)],
    )
    assert (
        CompressionClassifier.fit(
            corpus.union(corpus).repartition(3), labels_df, examples_per_class=60
        )
        == classifier
    )


def test_scores_null_and_empty_values_and_filter_preserves_columns(spark, classifier):
    documents_df = with_conflicting_columns(
        documents(
            spark,
            [(1, None), (2, ""), (None, generate_text(501)), (4, generate_text(504))],
        )
    )
    scores = collect_by_id(classifier.score(documents_df))
    assert 0 <= scores[1].score == scores[2].score <= 1
    assert (scores[None].predicted, scores[4].predicted) == (1, 0)
    filtered_df = classifier.keep_good(documents_df)
    assert filtered_df.columns == documents_df.columns
    assert set(collect_by_id(filtered_df)) == {
        doc_id for doc_id, row in scores.items() if row.predicted
    }


@pytest.mark.parametrize("labels, score", [([], 0.5), ([(1, 1), (2, 1)], 0.75)])
def test_falls_back_to_class_prior_when_a_class_is_missing(
    spark, corpus, labels, score
):
    prior_only_classifier = CompressionClassifier.fit(
        corpus, frame(spark, LABELS_SCHEMA, labels)
    )
    assert prior_only_classifier.probabilities(
        pa.array([generate_text(1), generate_text(4), None])
    ) == pytest.approx([score] * 3)


def test_one_example_per_class_yields_valid_probabilities():
    scores = CompressionClassifier.from_examples([b"a"], [b"b"], 0.5).probabilities(
        pa.array(["a", "b" * 5000])
    )
    assert all(0 <= score <= 1 for score in scores)
