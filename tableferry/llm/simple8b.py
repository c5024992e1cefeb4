"""Simple-8b encoding, which bit-packs as many unsigned integers as fit into each 64-bit word.

The top four bits of a word are its *selector* (Anh and Moffat, "Index compression using 64-bit
words", 2010). Selectors 2 to 15 divide the 60 payload bits evenly among their values, with the first
value in the lowest bits. The other two selectors are escape codes:

- ``RUN``: run-length encoding, with the value in the low 32 bits and the count in the next 28.
- ``WIDE``: a prefix word that stores the top four bits of the single value in the next word.

Words never span block boundaries, so decoding can start at any block.
"""

import numpy as np

from tableferry.llm.batches import lengths_to_offsets, run_offsets

BLOCK_VALUES = 512
RUN, WIDE = 0, 1

# Number of values per word, indexed by selector.
_VALUES_PER_SELECTOR = np.array([0, 0, 60, 30, 20, 15, 12, 10, 8, 7, 6, 5, 4, 3, 2, 1])
_PAYLOAD_BITS = 60
_PAYLOAD_MASK = np.uint64((1 << _PAYLOAD_BITS) - 1)
_RUN_VALUE_MASK = np.uint64(0xFFFF_FFFF)
_PACKING_SELECTORS = range(2, 16)


def _shifts(selector: int) -> tuple[np.ndarray, np.uint64]:
    """Return the bit offsets of a word's values as a column vector, and the mask for one value."""
    count = int(_VALUES_PER_SELECTOR[selector])
    bits = _PAYLOAD_BITS // count
    return bits * np.arange(count, dtype=np.uint64)[:, None], np.uint64((1 << bits) - 1)


def _choose_selectors(values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the selector and value count for a word starting at each position."""
    size = len(values)
    remaining = np.minimum(
        BLOCK_VALUES - (np.arange(size) & BLOCK_VALUES - 1), np.arange(size, 0, -1)
    )
    # Float rounding can only overestimate widths above 53 bits, which need their own word anyway.
    widths = np.frexp(values.astype(float))[1].astype(np.uint8)
    selectors = np.full(size, _PACKING_SELECTORS[-1], np.uint8)
    max_widths = widths.copy()
    window_size = 1
    for count in _VALUES_PER_SELECTOR[_PACKING_SELECTORS[-2::-1]].tolist():
        for lookahead in range(window_size, min(count, size)):
            np.maximum(
                max_widths[:-lookahead], widths[lookahead:], out=max_widths[:-lookahead]
            )
        fits = (max_widths <= _PAYLOAD_BITS // count) & (remaining >= count)
        window_size = count
        if not fits.any():
            break
        selectors -= fits

    counts = _VALUES_PER_SELECTOR[selectors]
    run_bounds = run_offsets(values)
    run_lengths = np.minimum(
        np.repeat(run_bounds[1:], np.diff(run_bounds)) - np.arange(size), remaining
    )
    is_run = (run_lengths > counts) & (values <= _RUN_VALUE_MASK)
    selectors[is_run], counts[is_run] = RUN, run_lengths[is_run]
    return selectors, counts


def _find_word_starts(counts: np.ndarray) -> np.ndarray:
    """Return the index of each word's first value, vectorizing the scan across blocks."""
    is_start = np.zeros(len(counts), bool)
    cursors = np.arange(0, len(counts), BLOCK_VALUES)
    while len(cursors):
        is_start[cursors] = True
        cursors = cursors + counts[cursors]
        cursors = cursors[(cursors % BLOCK_VALUES > 0) & (cursors < len(counts))]
    return np.flatnonzero(is_start)


def pack(values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Encode the values and return the packed words and the word offset of each block."""
    values = values.astype(np.uint64)
    selectors, counts = _choose_selectors(values)
    starts = _find_word_starts(counts)
    selectors = selectors[starts]
    first_values = values[starts]
    words = selectors.astype(np.uint64) << _PAYLOAD_BITS
    run_indices = np.flatnonzero(selectors == RUN)
    words[run_indices] |= (
        counts[starts[run_indices]].astype(np.uint64) << 32 | first_values[run_indices]
    )
    for selector in _PACKING_SELECTORS:
        word_indices, (shifts, mask) = np.flatnonzero(selectors == selector), _shifts(
            selector
        )
        word_values = values[starts[word_indices] + np.arange(len(shifts))[:, None]]
        words[word_indices] |= np.bitwise_or.reduce(
            (word_values & mask) << shifts, axis=0
        )

    wide_indices = np.flatnonzero(first_values > _PAYLOAD_MASK)
    words = np.insert(
        words,
        wide_indices,
        first_values[wide_indices] >> _PAYLOAD_BITS | WIDE << _PAYLOAD_BITS,
    )
    starts = np.insert(starts, wide_indices, starts[wide_indices])
    return words, np.searchsorted(starts, np.arange(0, len(values), BLOCK_VALUES))


def unpack(words: np.ndarray) -> np.ndarray:
    """Decode complete blocks, processing all words with the same selector together."""
    selectors = (words >> _PAYLOAD_BITS).astype(np.uint8)
    payloads = words & _PAYLOAD_MASK
    counts = np.where(
        selectors == RUN,
        (payloads >> 32).astype(np.int64),
        _VALUES_PER_SELECTOR[selectors],
    )
    starts = lengths_to_offsets(counts)
    values = np.repeat(payloads & _RUN_VALUE_MASK, counts)
    for selector in _PACKING_SELECTORS:
        word_indices, (shifts, mask) = np.flatnonzero(selectors == selector), _shifts(
            selector
        )
        values[starts[word_indices] + np.arange(len(shifts))[:, None]] = (
            payloads[word_indices] >> shifts & mask
        )
    wide_indices = np.flatnonzero(selectors == WIDE)
    values[starts[wide_indices]] |= payloads[wide_indices] << _PAYLOAD_BITS
    return values
