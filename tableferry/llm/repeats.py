"""Exact substring deduplication using suffix arrays built by prefix-free parsing.

All occurrences of a substring are adjacent in a suffix array. Equal substrings share an anchor (see
:mod:`anchors`), so the array for a whole corpus can be built in independent partitions:

1. Sort only the anchors. A segment with a unique anchor cannot contain duplicates.
2. Sort the remaining segments by anchor. Each task receives highly repetitive text and sorts its
   suffixes by prefix-free parsing. Every occurrence of a substring after the first is a duplicate.
   Identical segments in the same batch send their text through this shuffle only once.
3. A frequent anchor spans many chunks and tasks. Each emits only its first occurrence of every
   substring as a candidate, and the candidates are then compared by content.

Hashes are used only to co-locate candidates. Bytes are compared directly, so the result is exact.
"""

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from numpy.lib.stride_tricks import sliding_window_view
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_list,
    crc32,
    lit,
    octet_length,
    sort_array,
    struct,
    when,
)

from tableferry.llm.anchors import split_into_segments
from tableferry.llm.batches import (
    to_binary_array,
    flat_bytes,
    lengths_to_offsets,
    parent_indices,
    concat_ranges,
    iter_row_sub_batches,
    run_offsets,
    iter_sub_batch_slices,
)
from tableferry.llm.frames import (
    materialize,
    with_computed_columns,
    with_lookup,
    workspace,
)
from tableferry.llm.prefix_free import argsort_suffixes

REPEAT_BYTES = 100
CHUNK_BYTES = 1 << 20

_Batches = Iterator[pa.RecordBatch]
# The checksum distinguishes different texts that share a doc_id.
_POSITION_COLUMNS = ("doc_id", "checksum", "start")
_SPAN_COLUMNS = [*_POSITION_COLUMNS, "stop", "undecided"]
_POSITION_SCHEMA = "doc_id long, checksum long, start long"


def _bytes() -> Column:
    return coalesce("text", lit("")).cast("binary")


def _extract_anchors(batches: _Batches, length: int) -> _Batches:
    for docs in iter_row_sub_batches(batches):
        segments = split_into_segments(*flat_bytes(docs["text"]), length)
        doc_ids = docs["doc_id"].take(segments.texts)
        rows = pa.record_batch(
            {"anchor": segments.anchors, "doc_id": doc_ids, "start": segments.starts}
        )
        yield pa.concat_batches([rows, rows.filter(segments.may_repeat)])


def _filter_duplicate_anchors(batches: _Batches) -> _Batches:
    """Filter anchor-sorted rows to duplicates, plus boundary rows that may match another batch."""
    for batch in batches:
        anchors = batch["anchor"].to_numpy()
        matches_neighbor = np.concatenate([[True], anchors[1:] == anchors[:-1], [True]])
        yield batch.select(["doc_id", "start"]).filter(
            matches_neighbor[1:] | matches_neighbor[:-1]
        )


def _find_candidate_starts(texts: DataFrame, length: int) -> DataFrame:
    """Return, per ``doc_id``, the ``starts`` of segments whose anchor may be duplicated."""
    return (
        texts.mapInArrow(
            partial(_extract_anchors, length=length),
            "anchor long, doc_id long, start long",
        )
        .repartitionByRange("anchor", "doc_id")
        .sortWithinPartitions("anchor")
        .mapInArrow(_filter_duplicate_anchors, "doc_id long, start long")
        .groupBy("doc_id")
        .agg(collect_list(col("start").cast("int")).alias("starts"))
    )


def _nullify_duplicate_text(rows: pa.RecordBatch) -> pa.RecordBatch:
    """Set ``text`` to null for duplicates of an earlier segment, as they are removed in full."""
    text_codes = rows["text"].dictionary_encode().indices.to_numpy()
    positions = np.stack([rows[name].to_numpy() for name in _POSITION_COLUMNS])
    order = np.lexsort([*positions[::-1], text_codes])
    first_indices = order[run_offsets(text_codes[order])[:-1]][text_codes]
    is_duplicate = (positions != positions[:, first_indices]).any(axis=0)
    return rows.drop_columns("text").append_column(
        "text", pc.if_else(is_duplicate, None, rows["text"])
    )


def _extract_candidate_segments(batches: _Batches, length: int) -> _Batches:
    for docs in iter_row_sub_batches(batches):
        data, offsets = flat_bytes(docs["text"])
        segments = split_into_segments(data, offsets, length)
        is_candidate = np.zeros(len(data), bool)
        doc_indices = parent_indices(docs["starts"].offsets.to_numpy())
        candidate_starts = offsets[doc_indices] + docs["starts"].flatten().to_numpy()
        is_candidate[candidate_starts[candidate_starts < offsets[doc_indices + 1]]] = (
            True
        )
        positions = offsets[segments.texts] + segments.starts
        selected = np.flatnonzero(is_candidate[positions])
        sizes = segments.counts[selected] + length - 1
        columns = {
            "anchor": segments.anchors[selected],
            "doc_id": docs["doc_id"].take(segments.texts[selected]),
            "checksum": docs["checksum"].take(segments.texts[selected]),
            "start": segments.starts[selected],
            "size": sizes,
            "text": to_binary_array(
                data[concat_ranges(positions[selected], sizes)],
                lengths_to_offsets(sizes),
            ),
        }
        yield _nullify_duplicate_text(pa.record_batch(columns))


def _count_rows_in_chunk(rows: pa.RecordBatch) -> int:
    return next(
        iter_sub_batch_slices(lengths_to_offsets(rows["size"].to_numpy()), CHUNK_BYTES)
    ).stop


def _iter_chunks(batches: _Batches) -> Iterator[tuple[pa.RecordBatch, list[int]]]:
    """Yield size-bounded chunks of sorted segments, with the anchors that may span other chunks."""
    buffer, boundary_anchors = None, []
    for batch in batches:
        if buffer is None:
            buffer = batch
            boundary_anchors = [batch["anchor"][0].as_py()]
        else:
            buffer = pa.concat_batches([buffer, batch])
        while (max_rows := _count_rows_in_chunk(buffer)) < len(buffer):
            anchors = buffer["anchor"].to_numpy()
            group_start = int(np.searchsorted(anchors, anchors[max_rows]))
            size, split_anchors = (
                (group_start, []) if group_start else (max_rows, [anchors[0]])
            )
            yield buffer[:size], boundary_anchors + split_anchors
            buffer = buffer[size:]
            boundary_anchors = split_anchors
    if buffer is not None:
        yield buffer, [*boundary_anchors, buffer["anchor"][-1].as_py()]


def _find_repeats_in_chunk(
    chunk: pa.RecordBatch, boundary_anchors: list[int], length: int
) -> _Batches:
    """Yield the chunk's duplicate spans, then ``undecided`` spans that need a cross-chunk check."""
    chunk = chunk.take(
        run_offsets(*(chunk[name].to_numpy() for name in _POSITION_COLUMNS))[:-1]
    )
    data, offsets = flat_bytes(chunk["text"])
    counts = np.diff(offsets) - length + 1
    positions = concat_ranges(offsets[:-1], counts)
    row_indices = parent_indices(lengths_to_offsets(counts))
    substrings = sliding_window_view(data, length)

    # An anchor's segments are in corpus order, so a substring's lowest index is its first occurrence.
    order = argsort_suffixes(data, offsets, positions, length)
    group_offsets = run_offsets(substrings[positions[order]].view(f"S{length}").ravel())
    is_first = np.zeros(len(positions), bool)
    is_first[np.minimum.reduceat(order, group_offsets[:-1])] = True

    def build_spans(
        start_indices: np.ndarray, sizes: np.ndarray | int, undecided: pa.Array
    ) -> pa.RecordBatch:
        doc_ids, checksums, starts = (
            chunk.select(_POSITION_COLUMNS).take(row_indices[start_indices]).columns
        )
        starts = (
            starts.to_numpy()
            + positions[start_indices]
            - offsets[row_indices[start_indices]]
        )
        columns = [doc_ids, checksums, starts, starts + sizes + length - 1, undecided]
        return pa.record_batch(columns, _SPAN_COLUMNS)

    run_bounds = run_offsets(row_indices, is_first)
    is_duplicate = ~is_first[run_bounds[:-1]]
    yield build_spans(
        run_bounds[:-1][is_duplicate],
        np.diff(run_bounds)[is_duplicate],
        pa.nulls(is_duplicate.sum(), pa.binary()),
    )
    undecided_indices = np.flatnonzero(
        is_first & np.isin(chunk["anchor"].to_numpy(), boundary_anchors)[row_indices]
    )
    contents = substrings[positions[undecided_indices]].ravel()
    yield build_spans(
        undecided_indices,
        1,
        to_binary_array(contents, length * np.arange(len(undecided_indices) + 1)),
    )


def _find_repeats_in_partition(batches: _Batches, length: int) -> _Batches:
    for chunk, boundary_anchors in _iter_chunks(batches):
        duplicates = chunk.filter(chunk["text"].is_null())
        candidates = chunk.drop_null()
        stops = pc.add(duplicates["start"], duplicates["size"])
        yield pa.record_batch(
            [*duplicates.select(_POSITION_COLUMNS).columns, stops, duplicates["text"]],
            _SPAN_COLUMNS,
        )
        if len(candidates):
            yield from _find_repeats_in_chunk(candidates, boundary_anchors, length)


def _find_repeated_spans(docs: DataFrame, length: int) -> DataFrame:
    """Return the ``removed`` spans for each ``doc_id`` and ``checksum``. Spans may overlap."""
    texts = docs.filter(col("doc_id").isNotNull()).select(
        col("doc_id").cast("long"), _bytes().alias("text")
    )
    with workspace(docs.sparkSession) as store:
        candidate_spans = store(
            texts.join(store(_find_candidate_starts(texts, length)), "doc_id")
            .withColumn("checksum", crc32("text"))
            .mapInArrow(
                partial(_extract_candidate_segments, length=length),
                f"anchor long, {_POSITION_SCHEMA}, size long, text binary",
            )
            .repartitionByRange("anchor", "doc_id")
            .sortWithinPartitions("anchor", *_POSITION_COLUMNS)
            .mapInArrow(
                partial(_find_repeats_in_partition, length=length),
                f"{_POSITION_SCHEMA}, stop long, undecided binary",
            )
        )
        rank = F.rank().over(
            Window.partitionBy("undecided").orderBy(*_POSITION_COLUMNS)
        )
        ranked = candidate_spans.filter("undecided IS NOT NULL").withColumn(
            "rank", rank
        )
        spans = candidate_spans.filter("undecided IS NULL").union(
            ranked.filter("rank > 1").drop("rank")
        )
        sorted_spans = sort_array(collect_list(struct("start", "stop"))).alias(
            "removed"
        )
        return materialize(spans.groupBy("doc_id", "checksum").agg(sorted_spans))


def _remove_spans(
    text: bytes, spans: list[dict], whole_characters: bool
) -> tuple[list[dict], bytes]:
    """Merge sorted spans that overlap or touch, and return them with the remaining bytes."""
    removed: list[dict] = []
    for span in spans:
        while whole_characters and span["start"] and text[span["start"]] & 0xC0 == 0x80:
            span["start"] -= 1
        while (
            whole_characters
            and span["stop"] < len(text)
            and text[span["stop"]] & 0xC0 == 0x80
        ):
            span["stop"] += 1
        if removed and span["start"] <= removed[-1]["stop"]:
            removed[-1]["stop"] = max(removed[-1]["stop"], span["stop"])
        else:
            removed.append(span)
    bounds = [
        0,
        *(bound for span in removed for bound in (span["start"], span["stop"])),
        len(text),
    ]
    return removed, b"".join(
        text[start:stop] for start, stop in zip(bounds[::2], bounds[1::2])
    )


def with_repeats_removed(
    docs: DataFrame, length: int = REPEAT_BYTES, whole_characters: bool = False
) -> DataFrame:
    """Add ``removed`` (maximal spans of duplicate bytes) and ``kept`` (the remaining bytes).

    A byte is a duplicate if it lies in a substring of ``length`` bytes that also starts earlier,
    either in a document with a smaller ``doc_id`` or in the same document. Substrings never cross
    documents and are matched against the original input. Each span has ``start`` and ``stop``
    offsets into the UTF-8 bytes; ``whole_characters`` expands it to character boundaries.

    Null text is treated as empty. Identical rows count as one document and get the same result.
    Different texts with the same id are ordered by checksum. Rows with a null id are excluded from
    matching.
    """

    def remove_repeats(batches: Iterator[pa.Array]) -> Iterator[list]:
        for rows in iter_row_sub_batches(
            map(pa.RecordBatch.from_struct_array, batches)
        ):
            inputs = zip(rows["text"].to_pylist(), rows["removed"].to_pylist())
            results = (
                _remove_spans(text, spans or [], whole_characters)
                for text, spans in inputs
            )
            removed, kept = zip(*results)
            yield pa.array(removed, rows["removed"].type), pa.array(kept, pa.binary())

    spans = _find_repeated_spans(docs, length)
    docs_with_spans = with_lookup(
        docs, spans, doc_id=col("doc_id"), checksum=crc32(_bytes())
    )
    schema = "removed array<struct<start: long, stop: long>>, kept binary"
    return with_computed_columns(
        docs_with_spans,
        struct(_bytes().alias("text"), "removed"),
        remove_repeats,
        schema,
    )


def drop_repeats(docs: DataFrame, length: int = REPEAT_BYTES) -> DataFrame:
    """Remove duplicate substrings from ``text`` and drop documents that are fully duplicated.

    Only whole characters are removed. Text without duplicates is unchanged, even if null or empty.
    """
    row_without_text = struct("*").withField("text", lit(None).cast("string"))
    rows = docs.select("doc_id", "text", row_without_text.alias("row"))
    is_unchanged = F.size("removed") == 0
    text = when(is_unchanged, col("text")).otherwise(col("kept").cast("string"))
    return (
        with_repeats_removed(rows, length, whole_characters=True)
        .filter(is_unchanged | (octet_length("kept") > 0))
        .select(col("row").withField("text", text).alias("row"))
        .select("row.*")
    )
