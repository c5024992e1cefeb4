"""Vectorized 64-bit hashing of byte windows, words and shingles over batches of texts."""

from itertools import pairwise
from typing import NamedTuple

import numpy as np

from tableferry.llm.batches import (
    lengths_to_offsets,
    parent_indices,
    concat_ranges,
    run_offsets,
)

# The increment and the two multipliers of the SplitMix64 generator.
GOLDEN_GAMMA = np.uint64(0x9E3779B97F4A7C15)
_MULTIPLIERS = np.uint64(0xBF58476D1CE4E5B9), np.uint64(0x94D049BB133111EB)

_BASE = 0xD1342543DE82EF95
_INVERSE_BASE = pow(_BASE, -1, 1 << 64)


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the bijective SplitMix64 finalizer to unsigned 64-bit integers."""
    values = (values ^ (values >> 30)) * _MULTIPLIERS[0]
    values ^= values >> 27
    values *= _MULTIPLIERS[1]
    values ^= values >> 31
    return values


class RollingHash:
    """Karp-Rabin hashing of arbitrary spans of a sequence. Only the high bits are well mixed."""

    def __init__(self, values: np.ndarray):
        sums = np.full(len(values) + 1, _BASE, np.uint64).cumprod()
        sums[0] = 0
        sums[1:] *= values
        self._sums = sums.cumsum(out=sums)
        self._shifts = np.full(len(sums), _INVERSE_BASE, np.uint64).cumprod()

    def spans(self, starts: np.ndarray, stops: np.ndarray) -> np.ndarray:
        """Return a fully mixed hash of each span ``[start, stop)``."""
        hashes = (self._sums[stops] - self._sums[starts]) * self._shifts[starts]
        return mix64(hashes + (stops - starts).astype(np.uint64))

    def windows(self, width: int) -> np.ndarray:
        """Return the hash of every sliding window of ``width`` values."""
        return (self._sums[width:] - self._sums[:-width]) * self._shifts[:-width]


class ByteSpans(NamedTuple):
    """Byte spans, such as words or lines, with offsets that group them by text."""

    starts: np.ndarray
    stops: np.ndarray
    offsets: np.ndarray


def find_byte_spans(mask: np.ndarray, offsets: np.ndarray) -> ByteSpans:
    """Find the maximal runs of bytes where ``mask`` is true, split at text boundaries."""
    boundaries = np.ones(len(mask) + 1, bool)
    boundaries[1:-1] = mask[1:] != mask[:-1]
    boundaries[offsets] = True
    boundaries = np.flatnonzero(boundaries)
    selected = np.flatnonzero(mask[boundaries[:-1]])
    return ByteSpans(
        boundaries[selected],
        boundaries[selected + 1],
        np.searchsorted(boundaries[selected], offsets),
    )


def find_word_spans(data: np.ndarray, offsets: np.ndarray) -> ByteSpans:
    """Find the spans of words delimited by ASCII whitespace."""
    return find_byte_spans((data != 0x20) & ((data < 0x09) | (data > 0x0D)), offsets)


def hash_shingles(
    hashes: np.ndarray, offsets: np.ndarray, width: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the hashes of all ``width``-word shingles and their per-text offsets.

    A text with fewer than ``width`` words forms a single shingle.
    """
    counts = np.maximum(np.diff(offsets) - width + 1, 1)
    starts = concat_ranges(offsets[:-1], counts)
    stops = np.minimum(starts + width, np.repeat(offsets[1:], counts))
    return RollingHash(hashes).spans(starts, stops), lengths_to_offsets(counts)


def count_hash_occurrences(
    hashes: np.ndarray, offsets: np.ndarray
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return each text's sorted distinct hashes, their counts, and the per-text offsets."""
    hashes = hashes.copy()
    for start, stop in pairwise(offsets.tolist()):
        hashes[start:stop].sort()
    run_bounds = run_offsets(hashes, parent_indices(offsets))
    return (
        hashes[run_bounds[:-1]],
        np.diff(run_bounds),
        np.searchsorted(run_bounds, offsets),
    )
