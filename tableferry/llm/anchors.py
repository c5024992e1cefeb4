"""Split texts into segments so that equal substrings always fall in segments with the same anchor.

A substring's *anchor* (minimizer) is the minimum rolling hash over its windows of one third its
length, so it depends only on its content. Adjacent substrings usually share an anchor. A *segment*
is a run of substrings with the same anchor, and every substring starts in exactly one segment.
"""

from typing import NamedTuple

import numpy as np

from tableferry.llm.batches import concat_ranges, run_offsets
from tableferry.llm.hashing import RollingHash, mix64

MAX_STRINGS_PER_SEGMENT = 1024

_POSITION_MASK = np.uint64(0xFFFF_FFFF)


class Segments(NamedTuple):
    """Per-segment arrays of text index, start offset within the text, substring count and anchor.

    ``may_repeat`` flags segments whose anchor recurs. Only these can contain duplicate substrings.
    """

    texts: np.ndarray
    starts: np.ndarray
    counts: np.ndarray
    anchors: np.ndarray
    may_repeat: np.ndarray


def _sliding_minimum(values: np.ndarray, width: int) -> np.ndarray:
    current_width = 1
    while current_width < width:
        step = min(current_width, width - current_width)
        values = np.minimum(values[:-step], values[step:])
        current_width = current_width + step
    return values


def split_into_segments(data: np.ndarray, offsets: np.ndarray, length: int) -> Segments:
    """Split the texts into segments that cover all substrings of ``length`` bytes."""
    anchor_bytes = max(1, length // 3)
    hashes = RollingHash(data).windows(anchor_bytes)
    hashes_with_position = hashes & ~_POSITION_MASK | np.arange(
        len(hashes), dtype=np.uint64
    )
    minimizers = _sliding_minimum(hashes_with_position, length - anchor_bytes + 1)

    # First, find the runs of substrings that share an anchor position.
    limits = np.maximum(offsets[1:] - length + 1, offsets[:-1])
    is_boundary = np.zeros(len(data) + 1, bool)
    is_boundary[run_offsets(minimizers)] = is_boundary[offsets] = is_boundary[
        limits
    ] = True
    boundaries = np.flatnonzero(is_boundary)
    text_indices = np.searchsorted(offsets, boundaries[:-1], "right") - 1
    in_bounds = boundaries[:-1] < limits[text_indices]
    text_indices = text_indices[in_bounds]
    starts = boundaries[:-1][in_bounds]
    stops = boundaries[1:][in_bounds]
    # Rehash to spread out the anchors of periodic text, whose minimum hashes are unusually high.
    anchors = mix64(hashes[minimizers[starts] & _POSITION_MASK]).view(np.int64)

    # Periodic text produces consecutive runs with the same anchor. Merge them up to the size limit.
    merged_offsets = run_offsets(text_indices, anchors)
    first_runs = merged_offsets[:-1]
    last_runs = merged_offsets[1:] - 1
    segment_counts = -(
        (starts[first_runs] - stops[last_runs]) // MAX_STRINGS_PER_SEGMENT
    )
    first_runs = np.repeat(first_runs, segment_counts)
    last_runs = np.repeat(last_runs, segment_counts)
    text_indices = text_indices[first_runs]
    starts = starts[first_runs] + MAX_STRINGS_PER_SEGMENT * concat_ranges(
        0, segment_counts
    )
    substring_counts = np.minimum(stops[last_runs] - starts, MAX_STRINGS_PER_SEGMENT)
    return Segments(
        text_indices,
        starts - offsets[text_indices],
        substring_counts,
        anchors[first_runs],
        last_runs > first_runs,
    )
