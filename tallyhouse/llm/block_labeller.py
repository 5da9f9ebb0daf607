"""A bidirectional LSTM, implemented in NumPy, that classifies a page's blocks as main text or boilerplate.

Each block's features are the sum of its tag path embeddings, the mean of its hashed word embeddings and a few
numeric features. One LSTM runs forward over the page and one backward, so each prediction has the whole page as context.
"""

from __future__ import annotations

import functools
import zlib
from collections.abc import Iterable, Sequence
from itertools import chain
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from tallyhouse.llm.batches import EncodedWords, lengths_to_offsets, ranges
from tallyhouse.llm.html_blocks import Block

PATH_BUCKETS, PATH_SIZE = 1 << 14, 12
WORD_BUCKETS, WORD_SIZE = 1 << 13, 4
N_NUMERIC_FEATURES = 4
HIDDEN_SIZE = 16


class EmbeddingBags(NamedTuple):
    """One bag of embedding table indices per block, concatenated. Bags must be non-empty."""

    rows: np.ndarray
    sizes: np.ndarray

    def sums(self, table: np.ndarray) -> np.ndarray:
        return np.add.reduceat(
            table.take(self.rows, axis=0), lengths_to_offsets(self.sizes)[:-1]
        )

    def gradient(self, table: np.ndarray, d_sums: np.ndarray) -> np.ndarray:
        d_rows = np.repeat(d_sums, self.sizes, axis=0)
        return np.stack(
            [np.bincount(self.rows, column, len(table)) for column in d_rows.T], 1
        ).astype(table.dtype)


class PageBatch:
    """The input features for a batch of pages, which must contain at least one block in total.

    Pages are packed longest first, so the pages still active at a time step form a prefix and no padding is needed.
    For each slice in `steps`, `reading_order[direction, start:stop]` holds the block indices for that time step.
    """

    def __init__(self, pages: Sequence[Sequence[Block]]):
        blocks = list(chain.from_iterable(pages))
        paths = [_hash_path(block.path) for block in blocks]
        self.paths = EmbeddingBags(
            np.fromiter(chain.from_iterable(paths), np.int64),
            np.array([len(path) for path in paths]),
        )
        words = EncodedWords.of(
            pc.ascii_lower(
                pa.array([block.text for block in blocks], pa.large_string())
            )
        )
        self.words = EmbeddingBags(
            (words.hashes() % WORD_BUCKETS).astype(np.int64), np.diff(words.offsets)
        )
        self.measurements = np.column_stack(
            [
                np.tanh(self.words.sizes / 4),
                np.tanh(self.words.sizes / 30),
                [block.link_share for block in blocks],
                [block.text[-1] in ".!?。" for block in blocks],
            ]
        )

        lengths = np.array([len(page) for page in pages])
        batch_sizes = len(pages) - np.cumsum(np.bincount(lengths))[:-1]
        page_idx = np.argsort(-lengths, kind="stable")[
            ranges(np.zeros_like(batch_sizes), batch_sizes)
        ]
        step_idx = np.repeat(np.arange(len(batch_sizes)), batch_sizes)
        page_offsets = lengths_to_offsets(lengths)
        self.reading_order = np.stack(
            [
                page_offsets[page_idx] + step_idx,
                page_offsets[page_idx + 1] - 1 - step_idx,
            ]
        )
        step_offsets = lengths_to_offsets(batch_sizes).tolist()
        self.steps = [
            slice(start, stop) for start, stop in zip(step_offsets, step_offsets[1:])
        ]
        # Index of the same page at the previous time step. The first step uses -1, a trailing zero initial state.
        self.previous = np.where(
            step_idx > 0, np.arange(len(step_idx)) - batch_sizes[step_idx - 1], -1
        )


class _ForwardCache(NamedTuple):
    """Activations saved for the backward pass. All but `logits` are indexed by direction and packed position."""

    inputs: np.ndarray
    gates: np.ndarray
    cells: np.ndarray
    states: np.ndarray
    logits: np.ndarray


class BlockLabeller:
    """The BiLSTM block classifier. Its weights take about 1 MB."""

    def __init__(self, seed: int = 0, dtype: type = np.float32):
        normal = np.random.default_rng(seed).normal
        # Zero-initialize the embeddings so that tags, classes and words unseen in training have no effect.
        weights = {
            "paths": np.zeros((PATH_BUCKETS, PATH_SIZE)),
            "words": np.zeros((WORD_BUCKETS, WORD_SIZE)),
            "input": normal(
                0, 0.3, (2, PATH_SIZE + WORD_SIZE + N_NUMERIC_FEATURES, 4 * HIDDEN_SIZE)
            ),
            "recurrent": normal(0, 0.1, (2, HIDDEN_SIZE, 4 * HIDDEN_SIZE)),
            "gate_bias": np.zeros((2, 1, 4 * HIDDEN_SIZE)),
            "output": normal(0, 0.3, (2, HIDDEN_SIZE, 1)),
            "bias": np.zeros(1),
        }
        self.weights = {name: values.astype(dtype) for name, values in weights.items()}

    def is_main_text(self, pages: Sequence[Sequence[Block]]) -> list[np.ndarray]:
        """Return a boolean mask of the main text blocks for each page. Pages are classified independently."""
        lengths = [len(page) for page in pages]
        logits = self._forward(PageBatch(pages)).logits if any(lengths) else np.zeros(0)
        return np.split(logits > 0, np.cumsum(lengths)[:-1])

    def train(
        self,
        batches: Iterable[tuple[PageBatch, np.ndarray]],
        n_batches: int,
        learning_rate: float = 0.03,
    ) -> None:
        """Train with Adam and linear learning rate decay. Labels are 1 for main text, 0 for boilerplate, NaN if unknown."""
        first_moments = {
            name: np.zeros_like(values) for name, values in self.weights.items()
        }
        second_moments = {
            name: np.zeros_like(values) for name, values in self.weights.items()
        }
        for step, (batch, labels) in zip(range(1, n_batches + 1), batches):
            step_size = (
                learning_rate
                * (1.05 - step / n_batches)
                * (1 - 0.99**step) ** 0.5
                / (1 - 0.9**step)
            )
            for name, gradient in self.loss_and_gradients(batch, labels)[1].items():
                first_moments[name] += 0.1 * (gradient - first_moments[name])
                second_moments[name] += 0.01 * (gradient**2 - second_moments[name])
                self.weights[name] -= (
                    step_size
                    * first_moments[name]
                    / (np.sqrt(second_moments[name]) + 1e-6)
                )

    def loss_and_gradients(
        self, batch: PageBatch, labels: np.ndarray
    ) -> tuple[float, dict[str, np.ndarray]]:
        """Return the mean cross-entropy over labelled blocks and its gradients, using backpropagation through time."""
        weights = self.weights
        cache = self._forward(batch)
        sample_weights = ~np.isnan(labels) / max(np.count_nonzero(~np.isnan(labels)), 1)
        labels = np.nan_to_num(labels)
        loss = sample_weights @ (np.logaddexp(0, cache.logits) - labels * cache.logits)
        d_logits = (sample_weights * (_sigmoid(cache.logits) - labels)).astype(
            cache.logits.dtype
        )
        d_outputs = d_logits[batch.reading_order][:, :, None]
        d_gates = self._through_time(batch, cache, d_outputs @ weights["output"].mT)

        d_features = _sum_directions(d_gates @ weights["input"].mT, batch)
        d_paths, d_words, _ = np.split(
            d_features, [PATH_SIZE, PATH_SIZE + WORD_SIZE], axis=1
        )
        return float(loss), {
            "paths": batch.paths.gradient(weights["paths"], d_paths),
            "words": batch.words.gradient(
                weights["words"], d_words / batch.words.sizes[:, None]
            ),
            "input": cache.inputs.mT @ d_gates,
            "recurrent": cache.states[:, batch.previous].mT @ d_gates,
            "gate_bias": d_gates.sum(axis=1, keepdims=True),
            "output": cache.states[:, :-1].mT @ d_outputs,
            "bias": d_logits.sum(keepdims=True),
        }

    def _forward(self, batch: PageBatch) -> _ForwardCache:
        weights = self.weights
        mean_word_embeddings = (
            batch.words.sums(weights["words"]) / batch.words.sizes[:, None]
        )
        feature_groups = [
            batch.paths.sums(weights["paths"]),
            mean_word_embeddings,
            batch.measurements,
        ]
        features = np.hstack(feature_groups, dtype=weights["bias"].dtype)
        inputs = features[batch.reading_order]
        gates = inputs @ weights["input"] + weights["gate_bias"]
        cells, states = np.zeros((2, 2, len(features) + 1, HIDDEN_SIZE), features.dtype)
        input_gate, forget_gate, output_gate, candidate = np.split(gates, 4, axis=2)
        for step in batch.steps:
            prev = batch.previous[step]
            gates[:, step] += states[:, prev] @ weights["recurrent"]
            gates[:, step, :-HIDDEN_SIZE] = _sigmoid(gates[:, step, :-HIDDEN_SIZE])
            candidate[:, step] = np.tanh(candidate[:, step])
            cells[:, step] = (
                forget_gate[:, step] * cells[:, prev]
                + input_gate[:, step] * candidate[:, step]
            )
            states[:, step] = output_gate[:, step] * np.tanh(cells[:, step])
        logits = (
            _sum_directions(states[:, :-1] @ weights["output"], batch)[:, 0]
            + weights["bias"]
        )
        return _ForwardCache(inputs, gates, cells, states, logits)

    def _through_time(
        self, batch: PageBatch, cache: _ForwardCache, d_outputs: np.ndarray
    ) -> np.ndarray:
        """Backpropagate the hidden state output gradients through time, and return the gate pre-activation gradients."""
        input_gate, forget_gate, output_gate, candidate = np.split(
            cache.gates, 4, axis=2
        )
        tanh_cells = np.tanh(cache.cells[:, :-1])
        local_grads = np.concatenate(
            [
                candidate * input_gate * (1 - input_gate),
                cache.cells[:, batch.previous] * forget_gate * (1 - forget_gate),
                tanh_cells * output_gate * (1 - output_gate),
                input_gate * (1 - candidate**2),
            ],
            axis=2,
        )
        d_states = np.pad(d_outputs, ((0, 0), (0, 1), (0, 0)))
        d_cells = np.zeros_like(cache.cells)
        d_gates = np.empty_like(local_grads)
        for step in reversed(batch.steps):
            prev = batch.previous[step]
            d_cell = d_cells[:, step] + d_states[:, step] * output_gate[:, step] * (
                1 - tanh_cells[:, step] ** 2
            )
            d_gates[:, step] = local_grads[:, step] * np.concatenate(
                [d_cell, d_cell, d_states[:, step], d_cell], axis=2
            )
            d_cells[:, prev] = d_cell * forget_gate[:, step]
            d_states[:, prev] += d_gates[:, step] @ self.weights["recurrent"].mT
        return d_gates


@functools.lru_cache(maxsize=1 << 14)
def _hash_path(path: tuple[str, ...]) -> tuple[int, ...]:
    return tuple(
        zlib.crc32(component.encode()) % PATH_BUCKETS for component in ("/", *path)
    )


def _sum_directions(packed_values: np.ndarray, batch: PageBatch) -> np.ndarray:
    """Sum the forward and backward values for each block, returning them in the original block order."""
    forward_idx, backward_idx = np.argsort(batch.reading_order, axis=1)
    return packed_values[0, forward_idx] + packed_values[1, backward_idx]


def _sigmoid(values: np.ndarray) -> np.ndarray:
    return 0.5 + 0.5 * np.tanh(0.5 * values)
