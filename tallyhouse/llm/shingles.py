"""Word shingle sets stored as arrays of 64-bit hashes, with an exact Jaccard similarity check."""

from __future__ import annotations

from fractions import Fraction
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from tallyhouse.llm.batches import EncodedWords, lengths_to_offsets, ranges

# The increment and the two multipliers of the SplitMix64 generator.
_GOLDEN = np.uint64(0x9E3779B97F4A7C15)
_MIX_1 = np.uint64(0xBF58476D1CE4E5B9)
_MIX_2 = np.uint64(0x94D049BB133111EB)


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finalizer, a 64-bit bijection in which every input bit affects every output bit."""
    values = (values ^ (values >> 30)) * _MIX_1
    values = (values ^ (values >> 27)) * _MIX_2
    return values ^ (values >> 31)


class ShingleSets(NamedTuple):
    """Shingle sets stored in one flat array. Set `i` is `hashes[offsets[i]:offsets[i + 1]]`, in ascending order."""

    hashes: np.ndarray
    offsets: np.ndarray

    @classmethod
    def of_texts(cls, texts: pa.Array, width: int) -> ShingleSets:
        """Hash each text's distinct `width`-word shingles, ASCII-lowercased. Shorter texts yield one, or none if they have no words."""
        words = EncodedWords.of(pc.ascii_lower(texts))
        lengths = np.diff(words.offsets)
        # Zero-pad each text so that one shorter than `width` still forms a full shingle.
        starts = words.offsets[:-1] + np.arange(len(lengths)) * width
        padded = np.zeros(words.offsets[-1] + (len(lengths) + 1) * width, np.uint64)
        padded[ranges(starts, lengths)] = words.hashes()
        rolling_hashes = np.zeros(len(padded) - width, np.uint64)
        for shift in range(width):
            rolling_hashes = (
                rolling_hashes * _GOLDEN + padded[shift : shift + len(rolling_hashes)]
            )
        shingle_counts = np.where(lengths > 0, np.maximum(lengths - width + 1, 1), 0)
        return cls._distinct(
            mix64(rolling_hashes[ranges(starts, shingle_counts)]),
            lengths_to_offsets(shingle_counts),
        )

    @classmethod
    def from_bytes(cls, packed: pa.Array | pa.ChunkedArray) -> ShingleSets:
        sizes = pc.binary_length(packed).to_numpy() // 8
        return cls(
            np.frombuffer(b"".join(packed.to_pylist()), "<u8"),
            lengths_to_offsets(sizes),
        )

    def to_bytes(self) -> pa.Array:
        little_endian = self.hashes.astype("<u8", copy=False)
        return pa.array(
            [
                little_endian[start:stop].tobytes()
                for start, stop in pairwise(self.offsets)
            ],
            pa.binary(),
        )

    @property
    def sizes(self) -> np.ndarray:
        return np.diff(self.offsets)

    def take(self, rows: np.ndarray) -> ShingleSets:
        sizes = self.sizes[rows]
        return ShingleSets(
            self.hashes[ranges(self.offsets[rows], sizes)], lengths_to_offsets(sizes)
        )

    def owners(self) -> np.ndarray:
        """Return the index of the set that each hash belongs to."""
        return np.repeat(np.arange(len(self.offsets) - 1), self.sizes)

    @classmethod
    def _distinct(cls, hashes: np.ndarray, offsets: np.ndarray) -> ShingleSets:
        for start, stop in pairwise(offsets.tolist()):
            hashes[start:stop].sort()
        is_first = np.ones(len(hashes) + 1, bool)
        is_first[1:-1] = hashes[1:] != hashes[:-1]
        is_first[offsets] = True
        return cls(
            hashes[is_first[:-1]],
            offsets - np.searchsorted(np.flatnonzero(~is_first), offsets),
        )


class OverlapMatrix:
    """A bit matrix for a bounded number of sets: one row per set, one column per shingle shared by two or more."""

    def __init__(self, sets: ShingleSets, threshold: Fraction):
        self._sizes = sets.sizes
        self._threshold = threshold
        codes = pa.array(sets.hashes).dictionary_encode().indices.to_numpy()
        is_shared = np.bincount(codes) > 1
        shared_mask = is_shared[codes]
        rows = sets.owners()[shared_mask]
        columns = (np.cumsum(is_shared) - 1)[codes[shared_mask]]
        words_per_row = int(is_shared.sum()) // 64 + 1
        bits = np.zeros(len(self._sizes) * words_per_row, np.uint64)
        np.add.at(
            bits,
            rows * words_per_row + columns // 64,
            np.uint64(1) << (columns % 64).astype(np.uint64),
        )
        self._bits = bits.reshape(-1, words_per_row)
        self._shared = np.bincount(rows, minlength=len(self._sizes))

    def similar(self, query: int, candidates: np.ndarray) -> np.ndarray:
        """Return the indices in `candidates` whose Jaccard similarity with set `query` meets the threshold."""
        candidates = candidates[
            self._suffices(
                np.minimum(self._shared[query], self._shared[candidates]),
                query,
                candidates,
            )
        ]
        overlaps = np.bitwise_count(self._bits[candidates] & self._bits[query]).sum(
            axis=1, dtype=np.int64
        )
        return candidates[self._suffices(overlaps, query, candidates)]

    def _suffices(
        self, overlaps: np.ndarray, query: int, candidates: np.ndarray
    ) -> np.ndarray:
        unions = self._sizes[query] + self._sizes[candidates] - overlaps
        return (
            overlaps * self._threshold.denominator >= unions * self._threshold.numerator
        )
