"""Suffix sorting for repetitive texts using prefix-free parsing.

A *trigger* is a window of a few bytes with a low rolling hash. A *phrase* runs from the start of
one trigger to the end of the next. The distinct phrases form the *dictionary*, and the texts encoded
as phrases form the *parse*. Both are small when the texts are highly repetitive.

A phrase suffix longer than a trigger cannot be a proper prefix of another, because it ends in a
trigger and no phrase has an interior trigger. Two text suffixes are therefore ordered by their
phrase suffixes, using the dictionary's suffix array, with ties broken by the following phrases, using
the parse's suffix array (Boucher et al., "Prefix-free parsing for building big BWTs", 2019).
"""

from typing import NamedTuple

import numpy as np

from tableferry.llm.batches import (
    to_binary_array,
    flat_bytes,
    lengths_to_offsets,
    concat_ranges,
    run_offsets,
)
from tableferry.llm.hashing import RollingHash

TRIGGER_BYTES = 4
TRIGGER_PERIOD = 16

_DIGIT_BYTES = 4


class PrefixFreeParse(NamedTuple):
    """A phrase dictionary, plus each phrase's start, end-of-text offset and dictionary index."""

    starts: np.ndarray
    text_stops: np.ndarray
    entries: np.ndarray
    dictionary: np.ndarray
    entry_offsets: np.ndarray


def parse_phrases(data: np.ndarray, offsets: np.ndarray) -> PrefixFreeParse:
    """Split texts, which must be non-empty, into phrases. A text's last phrase stops at its end."""
    is_phrase_start = np.zeros(len(data), bool)
    hashes = RollingHash(data).windows(TRIGGER_BYTES)
    is_phrase_start[: len(hashes)] = hashes < (1 << 64) // TRIGGER_PERIOD
    for distance_to_end in range(1, TRIGGER_BYTES):
        is_phrase_start[np.maximum(offsets[1:] - distance_to_end, 0)] = False
    is_phrase_start[offsets[:-1]] = True

    starts = np.flatnonzero(is_phrase_start)
    text_stops = np.repeat(offsets[1:], np.diff(np.searchsorted(starts, offsets)))
    sizes = (
        np.minimum(np.append(starts[1:], len(data)) + TRIGGER_BYTES, text_stops)
        - starts
    )
    phrases = to_binary_array(
        data[concat_ranges(starts, sizes)], lengths_to_offsets(sizes)
    ).dictionary_encode()
    return PrefixFreeParse(
        starts, text_stops, phrases.indices.to_numpy(), *flat_bytes(phrases.dictionary)
    )


def rank_suffixes(
    data: np.ndarray, starts: np.ndarray, stops: np.ndarray
) -> np.ndarray:
    """Return the lexicographic rank of each ``data[start:stop]``. Ties share the lowest rank.

    Uses an MSD radix sort on four-byte digits, refining only the suffixes that are still tied.
    """
    padded = np.concatenate([data, np.zeros(_DIGIT_BYTES, np.uint8)])
    digits = np.ndarray(len(data) + 1, ">u4", padded, strides=1).astype(np.uint32)
    ranks = np.zeros(len(starts), np.int64)
    tied = np.arange(len(starts))
    depth = 0
    while len(tied):
        positions = starts[tied] + depth
        digit_sizes = np.minimum(stops[tied] - positions, _DIGIT_BYTES)
        excess_bits = 8 * (_DIGIT_BYTES - digit_sizes)
        # The sort key packs the current rank, the digit (zeroed past the stop) and the digit size.
        keys = (
            ranks[tied] << 35
            | digits[positions] >> excess_bits << excess_bits << 3
            | digit_sizes
        )
        order = np.argsort(keys)
        keys, tied = keys[order], tied[order]
        rank_offsets = run_offsets(keys >> 35)
        key_offsets = run_offsets(keys)
        run_starts = key_offsets[:-1]
        run_lengths = np.diff(key_offsets)
        ranks[tied] += np.repeat(run_starts, run_lengths) - np.repeat(
            rank_offsets[:-1], np.diff(rank_offsets)
        )
        tied = tied[
            np.repeat(
                (run_lengths > 1) & (keys[run_starts] & 7 == _DIGIT_BYTES), run_lengths
            )
        ]
        depth += _DIGIT_BYTES
    return ranks


def _rank_dictionary_suffixes(
    parsed: PrefixFreeParse, positions: np.ndarray, depth: int
) -> np.ndarray:
    """Rank the suffixes at ``positions`` and all full phrases, indexed by dictionary position."""
    offsets = parsed.entry_offsets
    needs_rank = np.zeros(len(parsed.dictionary), bool)
    needs_rank[positions] = needs_rank[offsets[:-1]] = True
    starts = np.flatnonzero(needs_rank)
    stops = np.repeat(offsets[1:], np.diff(np.searchsorted(starts, offsets)))
    ranks = np.zeros(len(parsed.dictionary), np.int64)
    ranks[starts] = rank_suffixes(
        parsed.dictionary, starts, np.minimum(stops, starts + depth)
    )
    return ranks


def _rank_parse_suffixes(
    parsed: PrefixFreeParse, phrase_ranks: np.ndarray, depth: int
) -> np.ndarray:
    """Rank the parse suffix that follows each phrase within its text."""
    next_starts = np.append(parsed.starts[1:], parsed.text_stops[-1])
    stops = np.searchsorted(
        parsed.starts, np.minimum(next_starts + depth, parsed.text_stops)
    )
    symbols = phrase_ranks[parsed.entries].astype(">u4").view(np.uint8)
    return rank_suffixes(
        symbols, _DIGIT_BYTES * np.arange(1, len(stops) + 1), _DIGIT_BYTES * stops
    )


def argsort_suffixes(
    data: np.ndarray, offsets: np.ndarray, positions: np.ndarray, depth: int
) -> np.ndarray:
    """Return the indices that sort the suffixes at ``positions`` by their first ``depth`` bytes.

    ``positions`` must be in ascending order. A suffix stops at the end of its text. The order of
    suffixes with the same first ``depth`` bytes is unspecified.
    """
    parsed = parse_phrases(data, offsets)
    suffix_counts = np.diff(
        np.searchsorted(positions, np.append(parsed.starts, len(data)))
    )
    shifts = parsed.entry_offsets[parsed.entries] - parsed.starts
    dict_positions = positions + np.repeat(shifts, suffix_counts)
    dict_ranks = _rank_dictionary_suffixes(parsed, dict_positions, depth)
    parse_ranks = _rank_parse_suffixes(
        parsed, dict_ranks[parsed.entry_offsets[:-1]], depth
    )
    return np.argsort(
        dict_ranks[dict_positions] << 32 | np.repeat(parse_ranks, suffix_counts)
    )
