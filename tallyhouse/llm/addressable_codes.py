"""Directly addressable codes (Brisaboa, Ladra and Navarro, 2013): variable-length integer encoding with random access.

Each value is split into chunks of bits, least significant first. Level 0 holds the first chunk of every value, level 1
the second chunk of those that need one, and so on. A continuation bitmap per level marks the values with more chunks.
A value's rank, the number of set bits before it, is its index in the next level. A rank directory provides that in
constant time.
"""

from __future__ import annotations

from collections.abc import Sequence
from typing import NamedTuple

import numpy as np

WORD = np.dtype("<u8")
WORDS_PER_RANK = 8
_BITMAP_COST = 1 + 1 / WORDS_PER_RANK


class Level(NamedTuple):
    """One level of the encoding, holding `count` chunks of `width` bits.

    `goes_on` is the continuation bitmap and `ranks` is its rank directory. Both are empty in the last level.
    """

    width: int
    count: int
    chunks: np.ndarray
    goes_on: np.ndarray
    ranks: np.ndarray

    def chunks_at(self, positions: np.ndarray) -> np.ndarray:
        word_idx, shift = np.divmod(positions * self.width, 64)
        shift = shift.astype(np.uint64)
        high_bits = self.chunks[np.minimum(word_idx + 1, len(self.chunks) - 1)] << (
            64 - shift
        )
        return (
            (self.chunks[word_idx] >> shift | high_bits) & ((1 << self.width) - 1)
        ).astype(np.uint32)

    def chunk_range(self, start: int, stop: int) -> np.ndarray:
        words = self.chunks[start // 64 * self.width : _word_count(stop) * self.width]
        return _unpack_bits(words, self.width)[start % 64 :][: stop - start]

    def marks_at(self, positions: np.ndarray) -> np.ndarray:
        return (
            self.goes_on[positions // 64] >> (positions % 64).astype(np.uint64) & 1
        ).astype(bool)

    def mark_range(self, start: int, stop: int) -> np.ndarray:
        bits = np.unpackbits(
            self.goes_on[start // 64 : _word_count(stop)].view(np.uint8),
            bitorder="little",
        )
        return bits[start % 64 :][: stop - start].view(bool)

    def rank(self, positions: np.ndarray) -> np.ndarray:
        """Return the number of set continuation bits before each position."""
        word_idx = positions // 64
        mask = (np.uint64(1) << (positions % 64).astype(np.uint64)) - 1
        ranks = self.ranks[word_idx // WORDS_PER_RANK].astype(
            np.int64
        ) + np.bitwise_count(self.goes_on[word_idx] & mask)
        for offset in range(1, WORDS_PER_RANK):
            ranks += np.bitwise_count(
                self.goes_on[np.maximum(word_idx - offset, 0)]
            ) * (word_idx % WORDS_PER_RANK >= offset)
        return ranks


class AddressableCodes:
    """A compressed sequence of unsigned 32-bit integers with random access."""

    def __init__(self, levels: Sequence[Level]):
        self.levels = levels

    @classmethod
    def encode(
        cls, values: np.ndarray, widths: Sequence[int] | None = None
    ) -> AddressableCodes:
        """Encode `values` with the given chunk widths, defaulting to the widths that minimize the encoded size."""
        *inner_widths, last_width = widths or optimal_chunk_widths(values)
        levels = []
        for width in inner_widths:
            has_next = values >= 1 << width
            bitmap = np.zeros(_word_count(len(values)), WORD)
            bitmap.view(np.uint8)[: (len(values) + 7) // 8] = np.packbits(
                has_next, bitorder="little"
            )
            ranks = np.cumulative_sum(
                np.bitwise_count(bitmap), dtype=WORD, include_initial=True
            )[:-1:WORDS_PER_RANK]
            levels.append(
                Level(width, len(values), _pack_bits(values, width), bitmap, ranks)
            )
            values = values[has_next] >> width
        if int(values.max(initial=0)) >> last_width:
            raise ValueError("The chunk widths do not cover the largest value")
        return cls(
            [
                *levels,
                Level(
                    last_width,
                    len(values),
                    _pack_bits(values, last_width),
                    np.zeros(0, WORD),
                    np.zeros(0, WORD),
                ),
            ]
        )

    @classmethod
    def from_words(cls, words: np.ndarray) -> AddressableCodes:
        """Wrap serialized words without copying or decoding them."""
        n_levels = int(words[0])
        shapes = words[1 : 1 + 2 * n_levels].reshape(-1, 2).tolist()
        remaining = words[1 + 2 * n_levels :]
        levels = []
        for width, count in shapes:
            bitmap_words = _word_count(count) if len(levels) < n_levels - 1 else 0
            sizes = [
                _word_count(count) * width,
                bitmap_words,
                -(-bitmap_words // WORDS_PER_RANK),
            ]
            if len(remaining) < sum(sizes):
                raise ValueError("The codes are cut short")
            *parts, remaining = np.split(remaining, np.cumsum(sizes))
            levels.append(Level(width, count, *parts))
        return cls(levels)

    def to_words(self) -> list[np.ndarray]:
        """Serialize as a header (level count, each level's width and count), then each level's chunks, bitmap and ranks."""
        header = [
            len(self.levels),
            *(field for level in self.levels for field in (level.width, level.count)),
        ]
        payload = (
            part
            for level in self.levels
            for part in (level.chunks, level.goes_on, level.ranks)
        )
        return [np.array(header, WORD), *payload]

    def __len__(self) -> int:
        return self.levels[0].count

    def take(self, positions: Sequence[int] | np.ndarray) -> np.ndarray:
        """Return the values at the given positions. Each lookup costs a few word reads per level, at any position."""
        indices = np.asarray(positions, np.int64)
        if len(indices) and not 0 <= indices.min() <= indices.max() < len(self):
            raise IndexError("A position lies outside the sequence")
        values = np.zeros(len(indices), np.uint32)
        pending = np.arange(len(indices))
        shift = 0
        for level in self.levels:
            values[pending] |= level.chunks_at(indices) << shift
            if len(level.goes_on):
                has_next = level.marks_at(indices)
                indices = level.rank(indices[has_next])
                pending = pending[has_next]
                shift = shift + level.width
        return values

    def slice(self, start: int, stop: int) -> np.ndarray:
        """Return the values in `[start, stop)`. A range is contiguous in every level, so each needs one rank query."""
        if not 0 <= start <= stop <= len(self):
            raise IndexError("The range lies outside the sequence")
        level = self.levels[0]
        values = level.chunk_range(start, stop)
        if len(self.levels) > 1 and stop > start:
            pending = np.flatnonzero(level.mark_range(start, stop))
            next_start = int(level.rank(np.array([start]))[0])
            values[pending] |= (
                AddressableCodes(self.levels[1:]).slice(
                    next_start, next_start + len(pending)
                )
                << level.width
            )
        return values


def optimal_chunk_widths(values: np.ndarray) -> list[int]:
    """Find the chunk widths that minimize total size, including bitmaps and rank directories, by dynamic programming."""
    n_bits = max(int(values.max(initial=0)).bit_length(), 1)
    best = {n_bits: (0.0, [])}
    for low in reversed(range(n_bits)):
        n_chunks = np.count_nonzero(values >= 1 << low) if low else len(values)
        best[low] = min(
            (
                n_chunks * (high - low + _BITMAP_COST * (high < n_bits))
                + best[high][0],
                [high - low, *best[high][1]],
            )
            for high in range(low + 1, n_bits + 1)
        )
    return best[0][1]


def _word_count(n_bits: int) -> int:
    return -(-n_bits // 64)


def _pack_bits(values: np.ndarray, width: int) -> np.ndarray:
    """Bit-pack the low `width` bits of each value. Each group of 64 fills `width` words; the last is zero-padded."""
    words = np.zeros((_word_count(len(values)), width), WORD)
    for rows in _cache_sized_slices(len(words)):
        chunks = values[64 * rows.start : 64 * rows.stop].astype(WORD) & (
            (1 << width) - 1
        )
        lanes = np.pad(chunks, (0, -len(chunks) % 64)).reshape(-1, 64)
        for lane in range(64):
            word_idx, shift = divmod(lane * width, 64)
            words[rows, word_idx] |= lanes[:, lane] << shift
            if shift + width > 64:
                words[rows, word_idx + 1] |= lanes[:, lane] >> (64 - shift)
    return words.ravel()


def _unpack_bits(words: np.ndarray, width: int) -> np.ndarray:
    words = words.reshape(-1, width)
    word_idx, shift = np.divmod(np.arange(64, dtype=np.uint64) * width, 64)
    lanes = np.empty((len(words), 64), np.uint32)
    for rows in _cache_sized_slices(len(words)):
        high_bits = words[rows][:, np.minimum(word_idx + 1, width - 1)] << (64 - shift)
        lanes[rows] = (words[rows][:, word_idx] >> shift | high_bits) & (
            (1 << width) - 1
        )
    return lanes.ravel()


def _cache_sized_slices(n_rows: int, step: int = 2048) -> list[slice]:
    return [slice(start, start + step) for start in range(0, n_rows, step)]
