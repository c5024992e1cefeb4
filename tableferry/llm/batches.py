"""Helpers to process Arrow batches as flat NumPy arrays, in sub-batches that bound task memory.

A list of lists is stored as flattened ``values`` plus ``offsets``: list ``i`` is
``values[offsets[i]:offsets[i + 1]]``.
"""

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa

SUB_BATCH_BYTES = 1 << 19


def flat_bytes(values: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return a string or binary array's bytes (zero-copy) and offsets, treating nulls as empty."""
    values = values.cast(pa.large_binary())
    if values.null_count:
        values = values.fill_null(b"")
    _, offsets, data = values.buffers()
    offsets = np.frombuffer(offsets, np.int64, len(values) + 1, 8 * values.offset)
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def to_binary_array(values: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Pack the raw bytes of each numeric list into one element of an Arrow binary array."""
    byte_offsets = pa.array(offsets * values.itemsize, pa.int32()).buffers()[1]
    buffers = [None, byte_offsets, pa.py_buffer(np.ascontiguousarray(values))]
    return pa.Array.from_buffers(pa.binary(), len(offsets) - 1, buffers)


def iter_sub_batch_slices(
    offsets: np.ndarray, max_values: int = SUB_BATCH_BYTES
) -> Iterator[slice]:
    """Yield slices of consecutive lists with at most ``max_values`` values in total.

    A list that exceeds the limit gets its own slice.
    """
    start = 0
    while start < len(offsets) - 1:
        stop = max(
            start + 1,
            int(np.searchsorted(offsets, offsets[start] + max_values, "right")) - 1,
        )
        yield slice(start, stop)
        start = stop


def iter_text_sub_batches(
    batches: Iterable[pa.Array], max_bytes: int = SUB_BATCH_BYTES
) -> Iterator[pa.Array]:
    """Yield the texts of all batches in order, in sub-batches of about ``max_bytes`` bytes."""
    for texts in batches:
        for row_slice in iter_sub_batch_slices(flat_bytes(texts)[1], max_bytes):
            yield texts[row_slice]


def iter_row_sub_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Like :func:`iter_text_sub_batches`, but for record batches with a ``text`` column."""
    for batch in batches:
        for row_slice in iter_sub_batch_slices(flat_bytes(batch["text"])[1]):
            yield batch[row_slice]


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def parent_indices(offsets: np.ndarray) -> np.ndarray:
    """Return the index of the parent list for each value."""
    return np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))


def concat_ranges(starts: np.ndarray | int, lengths: np.ndarray) -> np.ndarray:
    """Concatenate ``range(start, start + length)`` for each start and length."""
    offsets = lengths_to_offsets(lengths)
    return np.repeat(starts - offsets[:-1], lengths) + np.arange(offsets[-1])


def run_offsets(*columns: np.ndarray) -> np.ndarray:
    """Return the offsets of runs of consecutive rows that are equal in all columns."""
    is_boundary = np.ones(len(columns[0]) + 1, bool)
    is_boundary[1:-1] = np.any(
        [column[1:] != column[:-1] for column in columns], axis=0
    )
    return np.flatnonzero(is_boundary)


def reduce_lists(
    operation: np.ufunc, values: np.ndarray, offsets: np.ndarray
) -> np.ndarray:
    """Reduce each list to a single float. Empty lists reduce to 0."""
    result = np.zeros(len(offsets) - 1)
    is_non_empty = np.diff(offsets) > 0
    result[is_non_empty] = operation.reduceat(
        values, offsets[:-1][is_non_empty], dtype=float
    )
    return result
