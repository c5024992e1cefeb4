"""Language-agnostic, document-level features that measure how closely text resembles prose."""

import string

import numpy as np

from tableferry.llm.batches import parent_indices, reduce_lists
from tableferry.llm.hashing import (
    RollingHash,
    find_byte_spans,
    hash_shingles,
    count_hash_occurrences,
    find_word_spans,
)

_BYTE_CLASSES = {
    "lower_share": string.ascii_lowercase.encode(),
    "upper_share": string.ascii_uppercase.encode(),
    "digit_share": string.digits.encode(),
    "space_share": string.whitespace.encode(),
    "stop_share": b".?",
    "comma_share": b",;:",
    "exclamation_share": b"!",
    "bracket_share": b"()[]{}<>",
    "symbol_share": b"#$%&*+/=@\\^_`|~",
    "non_ascii_share": bytes(range(0x80, 0x100)),
}
_SENTENCE_ENDS = list(b".!?\"'")
_SHORT_WORD_BYTES = 3

FEATURES = (
    *_BYTE_CLASSES,
    "byte_entropy",
    "words",
    "mean_word_bytes",
    "longest_word_bytes",
    "short_word_share",
    "distinct_word_share",
    "top_word_share",
    "repeated_trigram_share",
    "words_per_line",
    "repeated_line_share",
    "ended_line_share",
)


def _safe_ratio(numerator: np.ndarray, denominator: np.ndarray) -> np.ndarray:
    return numerator / np.maximum(denominator, 1)


def _duplicate_ratio(hashes: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    return _safe_ratio(
        np.diff(offsets) - np.diff(count_hash_occurrences(hashes, offsets)[2]),
        np.diff(offsets),
    )


def _extract_byte_features(
    data: np.ndarray, offsets: np.ndarray
) -> dict[str, np.ndarray]:
    counts = np.bincount(
        parent_indices(offsets) << 8 | data, minlength=256 * (len(offsets) - 1)
    )
    frequencies = _safe_ratio(counts.reshape(-1, 256), np.diff(offsets)[:, None])
    features = {
        name: frequencies[:, list(byte_values)].sum(axis=1)
        for name, byte_values in _BYTE_CLASSES.items()
    }
    return features | {
        "byte_entropy": -(
            frequencies * np.log2(np.where(frequencies, frequencies, 1))
        ).sum(axis=1)
    }


def extract_text_features(data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Return one feature vector per text, in ``FEATURES`` order. Empty text yields all zeros."""
    hasher = RollingHash(data)
    words = find_word_spans(data, offsets)
    lines = find_byte_spans((data != 0x0A) & (data != 0x0D), offsets)
    word_count = np.diff(words.offsets)
    line_count = np.diff(lines.offsets)
    word_lengths = words.stops - words.starts
    word_hashes = hasher.spans(words.starts, words.stops)
    _, occurrences, distinct_offsets = count_hash_occurrences(
        word_hashes, words.offsets
    )
    short_word_count = reduce_lists(
        np.add, word_lengths <= _SHORT_WORD_BYTES, words.offsets
    )
    punctuated_line_count = reduce_lists(
        np.add, np.isin(data[lines.stops - 1], _SENTENCE_ENDS), lines.offsets
    )
    line_hashes = hasher.spans(lines.starts, lines.stops)
    features = _extract_byte_features(data, offsets) | {
        "words": word_count,
        "mean_word_bytes": _safe_ratio(
            reduce_lists(np.add, word_lengths, words.offsets), word_count
        ),
        "longest_word_bytes": reduce_lists(np.maximum, word_lengths, words.offsets),
        "short_word_share": _safe_ratio(short_word_count, word_count),
        "distinct_word_share": _safe_ratio(np.diff(distinct_offsets), word_count),
        "top_word_share": _safe_ratio(
            reduce_lists(np.maximum, occurrences - 1, distinct_offsets), word_count
        ),
        "repeated_trigram_share": _duplicate_ratio(
            *hash_shingles(word_hashes, words.offsets, 3)
        ),
        "words_per_line": _safe_ratio(word_count, line_count),
        "repeated_line_share": _duplicate_ratio(line_hashes, lines.offsets),
        "ended_line_share": _safe_ratio(punctuated_line_count, line_count),
    }
    return np.stack([features[name] for name in FEATURES], axis=1).astype(np.float32)
