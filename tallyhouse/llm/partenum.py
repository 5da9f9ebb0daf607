"""PartEnum signatures (Arasu, Ganti and Kaushik, 2006): sufficiently similar sets are guaranteed to share some.

Sets are bucketed into bands by size. Within a band, the Jaccard threshold bounds the Hamming distance (the size of
the symmetric difference) between similar sets. The shingle hash space is split into partitions of three cells each,
and every pair of cells yields a signature: a hash of the set's shingles in those cells. Changing all three signatures
of a partition takes at least two differences, so with enough partitions some signatures always match.

Two optimizations reduce false positives without losing recall. Each set emits only as many signatures as its size
requires, starting with those that cover the most shingles. It also emits a few spare signatures, so a join can skip
that many of its most frequent ones.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from fractions import Fraction
from itertools import combinations
from typing import NamedTuple

import numpy as np

from tallyhouse.llm.batches import lengths_to_offsets
from tallyhouse.llm.shingles import ShingleSets, mix64

CELLS_PER_PARTITION = 3
CELL_SUBSETS = tuple(combinations(range(CELLS_PER_PARTITION), CELLS_PER_PARTITION - 1))
BAND_GROWTH = Fraction(7, 4)
SLACK_RATIO = 0.1


class Signatures(NamedTuple):
    """Signatures for one size band. Similar sets share more than `spare` signatures in the larger set's band."""

    band: int
    spare: int
    owners: np.ndarray
    values: np.ndarray


class PartEnum:
    """The signature scheme for a given Jaccard threshold."""

    def __init__(self, threshold: Fraction):
        if not 0 < threshold <= 1:
            raise ValueError(
                f"The threshold must lie above 0 and be at most 1, not {threshold}"
            )
        self.threshold = threshold
        upper_bounds = [1]
        while upper_bounds[-1] * threshold < 2**31:
            upper_bounds.append(
                math.ceil(upper_bounds[-1] * max(BAND_GROWTH, 1 / threshold))
            )
        self._band_tops = np.array(upper_bounds)

    def signatures(self, sets: ShingleSets) -> Iterator[Signatures]:
        """Yield signatures for each non-empty set in its own band, and in the next if it could have a match there."""
        sizes = sets.sizes
        own_band = np.searchsorted(self._band_tops, sizes)
        max_band = np.searchsorted(self._band_tops, self._largest_partner(sizes))
        for band in np.union1d(own_band, max_band).tolist():
            rows = np.flatnonzero(
                (sizes > 0) & ((own_band == band) | (max_band == band))
            )
            if len(rows):
                band_signatures = self._sign(sets.take(rows), band)
                yield band_signatures._replace(owners=rows[band_signatures.owners])

    def _sign(self, sets: ShingleSets, band: int) -> Signatures:
        max_size = int(self._band_tops[band])
        max_distance = self._differences(max_size, max_size)
        spare = round(SLACK_RATIO * max_distance)
        # Use more partitions than the guarantee requires, so even the band's largest sets can skip their sparsest.
        n_partitions = (max_distance + 2 * spare) // 2 + 3

        counts, sums = (
            _sum_by_subset(cells) for cells in _aggregate_cells(sets, n_partitions)
        )
        slots = np.arange(counts.shape[1], dtype=np.uint64)
        values = mix64(sums + mix64(slots + np.uint64((band + 1) << 40)))
        distance_bounds = self._differences(
            sets.sizes, np.minimum(max_size, self._largest_partner(sets.sizes))
        )
        mask = _select_largest_signatures(counts, distance_bounds + spare + 1)
        return Signatures(band, spare, np.nonzero(mask)[0], values[mask].view(np.int64))

    def _largest_partner(self, sizes: np.ndarray) -> np.ndarray:
        return sizes * self.threshold.denominator // self.threshold.numerator

    def _differences(
        self, size: int | np.ndarray, other_size: int | np.ndarray
    ) -> int | np.ndarray:
        """Return the maximum Hamming distance between similar sets of the given sizes."""
        ratio = (1 - self.threshold) / (1 + self.threshold)
        return (size + other_size) * ratio.numerator // ratio.denominator


def _aggregate_cells(
    sets: ShingleSets, n_partitions: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return shingle counts and hash sums, indexed by set, partition and cell."""
    shape = (len(sets.sizes), n_partitions, CELLS_PER_PARTITION)
    # Cells are hash ranges, so each cell's shingles are contiguous in a sorted set.
    cells = (
        (sets.hashes >> 32) * np.uint64(n_partitions * CELLS_PER_PARTITION) >> 32
    ).astype(np.int64)
    counts = np.bincount(
        sets.owners() * n_partitions * CELLS_PER_PARTITION + cells,
        minlength=math.prod(shape),
    )
    sums = np.diff(
        np.cumulative_sum(sets.hashes, include_initial=True)[lengths_to_offsets(counts)]
    )
    return counts.reshape(shape), sums.reshape(shape)


def _sum_by_subset(cells: np.ndarray) -> np.ndarray:
    """Sum over each enumerated subset of cells, returning one row per set."""
    totals = np.stack(
        [sum(cells[:, :, cell] for cell in subset) for subset in CELL_SUBSETS], axis=2
    )
    return totals.reshape(len(cells), -1)


def _select_largest_signatures(
    counts: np.ndarray, min_distances: np.ndarray
) -> np.ndarray:
    """Return a mask of each set's largest signatures, enough that changing all takes `min_distances` differences.

    One difference can change all but one of a partition's signatures, so only its first and last signatures add to
    the required distance. The sort key depends only on the signature, so two sets select consistently among the
    signatures they share.
    """
    n_sets, n_slots = counts.shape
    sort_keys = np.arange(n_slots) - counts * n_slots
    keys_by_subset = [
        sort_keys[:, subset :: len(CELL_SUBSETS)] for subset in range(len(CELL_SUBSETS))
    ]
    cutoffs = np.sort(
        np.hstack(
            [np.minimum.reduce(keys_by_subset), np.maximum.reduce(keys_by_subset)]
        ),
        axis=1,
    )
    return sort_keys <= cutoffs[np.arange(n_sets), min_distances - 1][:, None]
