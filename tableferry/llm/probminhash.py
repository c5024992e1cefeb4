"""Weighted word shingles, their probability Jaccard similarity, and ProbMinHash signatures.

The similarity of weight vectors ``x`` and ``y`` is the sum, over their shared shingles ``i``, of
``1 / sum_j max(x_j / x_i, y_j / y_i)``. If no shingle repeats, this equals the Jaccard similarity of
the two sets. It is also the probability that two signatures match in a given register (Ertl,
"ProbMinHash", 2020).
"""

from functools import cached_property

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from tableferry.llm.batches import (
    flat_bytes,
    lengths_to_offsets,
    parent_indices,
    concat_ranges,
    iter_sub_batch_slices,
)
from tableferry.llm.hashing import (
    GOLDEN_GAMMA,
    RollingHash,
    mix64,
    hash_shingles,
    count_hash_occurrences,
    find_word_spans,
)

REGISTER = np.dtype("<u2")

_TAG_MASK = np.uint64(0xFFFF)
_EMPTY_REGISTER = np.finfo(np.float64).max.view(np.uint64)
_ARRIVALS_PER_BATCH = 1 << 16


class WeightedShingles:
    """The distinct lowercase shingles of each text in a batch, weighted ``1 + ln(occurrences)``.

    Log scaling prevents a frequently repeated line from outweighing the rest of its text.
    """

    def __init__(self, texts: pa.Array, shingle_words: int):
        data, offsets = flat_bytes(pc.utf8_lower(texts))
        words = find_word_spans(data, offsets)
        word_hashes = RollingHash(data).spans(words.starts, words.stops)
        self.hashes, counts, self.offsets = count_hash_occurrences(
            *hash_shingles(word_hashes, words.offsets, shingle_words)
        )
        self.weights = 1 + np.log(counts)
        self.totals = np.add.reduceat(self.weights, self.offsets[:-1])

    def _of(self, text_index: int) -> slice:
        return slice(self.offsets[text_index], self.offsets[text_index + 1])

    def similarity(self, left: int, right: int) -> float:
        """Return the exact probability Jaccard similarity of the texts at two indices."""
        left_hashes = self.hashes[self._of(left)]
        right_hashes = self.hashes[self._of(right)]
        positions = np.minimum(
            np.searchsorted(right_hashes, left_hashes), len(right_hashes) - 1
        )
        is_shared = right_hashes[positions] == left_hashes
        x = self.weights[self._of(left)][is_shared]
        y = self.weights[self._of(right)][positions[is_shared]]
        # Sorted by x / y, the max is the y term for shingles before i and the x term for the rest.
        order = np.argsort(x / y)
        x, y = x[order], y[order]
        x_sums = self.totals[left] - (x.cumsum() - x)
        y_sums = self.totals[right] - y[::-1].cumsum()[::-1]
        return float(np.sum(1 / (x_sums / x + y_sums / y)))

    @cached_property
    def _numbers(self) -> np.ndarray:
        return np.unique(self.hashes, return_inverse=True)[1]

    def similarity_bounds(self, query: int, candidates: np.ndarray) -> np.ndarray:
        """Return a similarity upper bound per candidate, exact if shared weights are proportional."""
        query_weights = np.zeros(len(self.hashes))
        query_weights[self._numbers[self._of(query)]] = self.weights[self._of(query)]
        sizes = self.offsets[candidates + 1] - self.offsets[candidates]
        shingle_indices = concat_ranges(self.offsets[candidates], sizes)
        starts = lengths_to_offsets(sizes)[:-1]
        matched_weights = query_weights[self._numbers[shingle_indices]]
        x = np.add.reduceat(matched_weights, starts) / self.totals[query]
        y = (
            np.add.reduceat(
                self.weights[shingle_indices] * (matched_weights > 0), starts
            )
            / self.totals[candidates]
        )
        return x * y / np.maximum(x + y - x * y, np.finfo(float).tiny)

    def signatures(self, num_registers: int) -> np.ndarray:
        """Return one signature row of ``num_registers`` 16-bit values per text."""
        # Even a text with few shingles needs several arrivals per register.
        cumulative_cost = self.offsets + num_registers * np.arange(len(self.offsets))
        chunks = []
        for texts in iter_sub_batch_slices(cumulative_cost, _ARRIVALS_PER_BATCH):
            offsets = self.offsets[texts.start : texts.stop + 1]
            shingle_slice = slice(offsets[0], offsets[-1])
            chunks.append(
                _fill_registers(
                    self.hashes[shingle_slice],
                    self.weights[shingle_slice],
                    offsets,
                    num_registers,
                )
            )
        return np.concatenate(chunks)


def generate_arrivals(
    hashes: np.ndarray, start_step: int, num_steps: int, num_registers: int
) -> tuple:
    """Draw exponential inter-arrival times and register indices from each shingle's Poisson process."""
    steps = np.arange(start_step + 1, start_step + num_steps + 1, dtype=np.uint64)[
        :, None
    ]
    random_bits = mix64(hashes + steps * GOLDEN_GAMMA).view(np.int64)
    intervals = -np.log((((random_bits >> 24) & 0xFF_FFFF_FFFF) + 0.5) / (1 << 40))
    return intervals, (random_bits & 0xFF_FFFF) * num_registers >> 24


def _fill_registers(
    hashes: np.ndarray, weights: np.ndarray, offsets: np.ndarray, num_registers: int
) -> np.ndarray:
    """Fill each register with its earliest-arriving shingle's tag, using weights as arrival rates.

    A shingle is pruned once its arrival time exceeds that of every register of its text, usually
    after one step. Positive floats sort like their bit patterns, so the arrival time and the
    shingle's tag are packed into one integer.
    """
    earliest = np.full((len(offsets) - 1, num_registers), _EMPTY_REGISTER)
    text_indices = parent_indices(offsets)
    last_times = np.zeros(len(hashes))
    step = 0
    while len(hashes):
        num_steps = 1 + step // 2
        intervals, registers = generate_arrivals(hashes, step, num_steps, num_registers)
        times = last_times + intervals.cumsum(axis=0) / weights
        packed = times.view(np.uint64) & ~_TAG_MASK | hashes & _TAG_MASK
        np.minimum.at(
            earliest.ravel(),
            (text_indices * num_registers + registers).ravel(),
            packed.ravel(),
        )
        cutoff_times = (earliest.max(axis=1) | _TAG_MASK).view(np.float64)
        active = np.flatnonzero(times[-1] <= cutoff_times[text_indices])
        hashes = hashes[active]
        weights = weights[active]
        text_indices = text_indices[active]
        last_times = times[-1, active]
        step = step + num_steps
    return (earliest & _TAG_MASK).astype(REGISTER)
