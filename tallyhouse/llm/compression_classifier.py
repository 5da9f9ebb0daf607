"""A quality classifier that compares how well two zstandard dictionaries compress a text.

One dictionary is trained on text labelled good and the other on text labelled bad. The feature is the number of bytes
that the good dictionary saves relative to the bad one, per byte of text. Platt scaling converts it to a probability,
and is fitted on examples held out from dictionary training.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyhouse.llm.batches import prepare_python_tasks
from tallyhouse.llm.frames import deduplicate_by_id
from tallyhouse.sources.scratch import materialize

COMPRESSION_LEVEL = 3
DICTIONARY_BYTES = 110 << 10
# In a long text, back-references soon outweigh the dictionary. Compressing in chunks makes scores length-independent.
CHUNK_BYTES = 1024
N_FOLDS = 4


@dataclass(frozen=True)
class CompressionClassifier:
    """Two compression dictionaries and a logistic model that maps byte savings to the probability of good quality."""

    good_dictionary: bytes
    bad_dictionary: bytes
    slope: float
    intercept: float

    @classmethod
    def fit(
        cls,
        documents: DataFrame,
        labels: DataFrame,
        examples_per_class: int = 2000,
        example_bytes: int = 4096,
    ) -> CompressionClassifier:
        """Fit on `documents` (`doc_id`, `text`) and their `labels` (`doc_id`, `quality`: 1 for good, 0 for bad).

        The training sample is bounded: for each class, the `examples_per_class` documents with the lowest id hashes,
        each truncated to its middle `example_bytes`. Class priors are computed over all labels. Null or conflicting
        labels and empty texts are ignored. If either class has no examples, every text gets the smoothed fraction of
        good labels as its score.
        """
        texts = deduplicate_by_id(documents.select("doc_id", "text"))
        labels = materialize(
            _drop_conflicting_labels(labels).join(texts, "doc_id", "left_semi"),
            "labels",
        )
        bad_labels, good_labels = (
            labels.filter(F.col("quality") == quality) for quality in (0, 1)
        )
        samples = [
            class_labels.orderBy(F.xxhash64("doc_id"), "doc_id").limit(
                examples_per_class
            )
            for class_labels in (bad_labels, good_labels)
        ]

        text_bytes = F.col("text").cast("binary")
        offset = F.greatest(F.length(text_bytes) - example_bytes, F.lit(0)) / 2
        excerpt = F.substring(text_bytes, offset.cast("int") + 1, example_bytes).alias(
            "excerpt"
        )
        examples = texts.filter(F.col("text") != "").join(
            F.broadcast(samples[0].unionByName(samples[1])), "doc_id"
        )
        rows = sorted(examples.select("doc_id", "quality", excerpt).collect())
        bad_texts, good_texts = (
            [bytes(row.excerpt) for row in rows if row.quality == quality]
            for quality in (0, 1)
        )
        return cls.from_examples(
            good_texts,
            bad_texts,
            good_share=(good_labels.count() + 1) / (labels.count() + 2),
        )

    @classmethod
    def from_examples(
        cls, good_texts: Sequence[bytes], bad_texts: Sequence[bytes], good_share: float
    ) -> CompressionClassifier:
        """Fit on in-memory texts, using `good_share` as the prior probability of the good class."""
        # Deduplicate to prevent leakage across folds: a duplicate would compress better than any unseen text.
        good_texts, bad_texts = list(dict.fromkeys(good_texts)), list(
            dict.fromkeys(bad_texts)
        )
        if not good_texts or not bad_texts:
            return cls(b"", b"", 0.0, float(np.log(good_share / (1 - good_share))))
        good_savings, bad_savings = [], []
        for fold in range(N_FOLDS):
            train_sets = (
                [text for i, text in enumerate(texts) if i % N_FOLDS != fold]
                for texts in (good_texts, bad_texts)
            )
            scorer = _make_savings_scorer(*map(_train_dictionary, train_sets))
            good_savings += map(scorer, good_texts[fold::N_FOLDS])
            bad_savings += map(scorer, bad_texts[fold::N_FOLDS])
        return cls(
            _train_dictionary(good_texts),
            _train_dictionary(bad_texts),
            *_fit_platt_scaling(good_savings, bad_savings, good_share),
        )

    def probabilities(self, texts: pa.Array) -> np.ndarray:
        """Return the probability that each full text is good. Null and empty texts are scored with zero savings."""
        scorer = _make_savings_scorer(self.good_dictionary, self.bad_dictionary)
        savings = np.fromiter(
            (scorer(text.as_py() or b"") for text in texts.cast(pa.large_binary())),
            float,
        )
        return _sigmoid(self.slope * savings + self.intercept)

    def score(self, documents: DataFrame) -> DataFrame:
        """Return `doc_id`, `score` and `predicted` (1 if the score is at least 0.5) per row, ignoring other columns.

        Texts are never truncated. Null ids and duplicate rows pass through, and empty input returns no rows.
        """
        scored = documents.select("doc_id", self._score(documents).alias("score"))
        return scored.withColumn("predicted", (F.col("score") >= 0.5).cast("int"))

    def keep_good(self, documents: DataFrame, min_score: float = 0.5) -> DataFrame:
        """Filter to rows that score at least `min_score`, preserving all columns. Does not shuffle."""
        return documents.filter(self._score(documents) >= min_score)

    def _score(self, documents: DataFrame) -> Column:
        prepare_python_tasks(documents.sparkSession)

        @F.arrow_udf("double")
        def quality_score(texts: pa.Array) -> pa.Array:
            return pa.array(self.probabilities(texts))

        return quality_score("text")


def _drop_conflicting_labels(labels: DataFrame) -> DataFrame:
    labels_by_doc = labels.filter(F.col("quality").isin(0, 1)).groupBy("doc_id")
    label_ranges = labels_by_doc.agg(
        F.min("quality").alias("quality"), F.max("quality").alias("best")
    )
    return label_ranges.filter(F.col("quality") == F.col("best")).drop("best")


def _pieces(text: bytes) -> list[bytes]:
    n_chunks = max(1, round(len(text) / CHUNK_BYTES))
    return [
        text[i * len(text) // n_chunks : (i + 1) * len(text) // n_chunks]
        for i in range(n_chunks)
    ]


def _train_dictionary(texts: Sequence[bytes]) -> bytes:
    """Train a zstandard dictionary, falling back to the concatenated texts if there are too few samples."""
    chunks = [chunk for text in texts for chunk in _pieces(text)]
    try:
        return zstandard.train_dictionary(
            DICTIONARY_BYTES, chunks, k=200, d=8, level=COMPRESSION_LEVEL
        ).as_bytes()
    except zstandard.ZstdError:
        return b"".join(chunks)


def _make_savings_scorer(
    good_dictionary: bytes, bad_dictionary: bytes
) -> Callable[[bytes], float]:
    good_compressor, bad_compressor = (
        zstandard.ZstdCompressor(
            COMPRESSION_LEVEL,
            zstandard.ZstdCompressionDict(dictionary),
            write_dict_id=False,
        )
        for dictionary in (good_dictionary, bad_dictionary)
    )

    def compute_savings(text: bytes) -> float:
        bytes_saved = sum(
            len(bad_compressor.compress(chunk)) - len(good_compressor.compress(chunk))
            for chunk in _pieces(text)
        )
        return bytes_saved / max(len(text), 1)

    return compute_savings


def _fit_platt_scaling(
    good_savings: Sequence[float], bad_savings: Sequence[float], good_share: float
) -> tuple[float, float]:
    """Fit Platt scaling by Newton's method. Smoothed targets keep the slope finite when the classes are separable."""
    counts = np.array([len(good_savings), len(bad_savings)])
    features = np.column_stack([[*good_savings, *bad_savings], np.ones(counts.sum())])
    targets = np.repeat(
        [(counts[0] + 1) / (counts[0] + 2), 1 / (counts[1] + 2)], counts
    )
    weights = np.repeat(np.array([good_share, 1 - good_share]) / counts, counts)

    def loss(params: np.ndarray) -> float:
        return weights @ (
            np.logaddexp(0, features @ params) - targets * (features @ params)
        )

    params = np.zeros(2)
    for _ in range(50):
        predicted = _sigmoid(features @ params)
        hessian = (features.T * weights * predicted * (1 - predicted)) @ features
        step = np.linalg.pinv(hessian) @ (
            features.T @ (weights * (predicted - targets))
        )
        params = min((params - step / 2**halvings for halvings in range(8)), key=loss)
    return float(params[0]), float(params[1])


def _sigmoid(values: np.ndarray) -> np.ndarray:
    return 0.5 + 0.5 * np.tanh(values / 2)
