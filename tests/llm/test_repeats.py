"""Tests for suffix sorting and repeated substring removal against brute-force references."""

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tableferry.llm import repeats
from tableferry.llm.anchors import split_into_segments
from tableferry.llm.prefix_free import parse_phrases, argsort_suffixes
from tableferry.llm.repeats import drop_repeats, with_repeats_removed
from tableferry.session import changed_settings
from tests.llm.support import (
    assert_conflicting_columns_preserved,
    make_documents,
    replace_random_words,
    flatten_texts,
    generate_text,
    reference_repeats,
    with_conflicting_columns,
)

BYTE_FRAGMENTS = [
    b"\0",
    b"\xff",
    b"ab",
    b"a" * 40,
    *(generate_text(n, 6).encode() for n in range(3)),
]
TEXTS = st.lists(st.sampled_from(BYTE_FRAGMENTS), min_size=1, max_size=12).map(b"".join)
REPETITIVE_CORPORA = st.lists(TEXTS, min_size=1, max_size=6)


@settings(max_examples=150, deadline=None, derandomize=True)
@given(texts=REPETITIVE_CORPORA, depth=st.sampled_from([1, 7, 30, 1000]))
def test_argsort_suffixes_matches_naive_sort(texts, depth):
    suffixes = [text[i : i + depth] for text in texts for i in range(len(text))]
    order = argsort_suffixes(*flatten_texts(texts), np.arange(len(suffixes)), depth)
    assert [suffixes[i] for i in order] == sorted(suffixes)


def test_duplicate_texts_do_not_grow_phrase_dictionary():
    single_parse, repeated_parse = (
        parse_phrases(*flatten_texts([generate_text(0, 500)] * copies))
        for copies in (1, 50)
    )
    assert len(single_parse.entries) > 100
    assert repeated_parse.dictionary.tobytes() == single_parse.dictionary.tobytes()


@settings(max_examples=150, deadline=None, derandomize=True)
@given(texts=REPETITIVE_CORPORA, length=st.sampled_from([1, 2, 12, 100]))
def test_segments_cover_each_substring_once_and_duplicates_share_anchor(texts, length):
    texts, anchors, positions = [b"", *texts, b""], {}, []
    for text_index, start, count, anchor, may_repeat in zip(
        *split_into_segments(*flatten_texts(texts), length)
    ):
        substrings = [
            texts[text_index][i : i + length] for i in range(start, start + count)
        ]
        assert all(
            anchors.setdefault(substring, anchor) == anchor for substring in substrings
        )
        assert may_repeat or len(set(substrings)) == count
        positions += [(text_index, i) for i in range(start, start + count)]
    counts = (len(text) - length + 1 for text in texts)
    assert positions == [
        (text_index, i) for text_index, count in enumerate(counts) for i in range(count)
    ]


@pytest.mark.parametrize(
    ("length", "chunk_bytes"), [(100, 1 << 20), (100, 2_000), (12, 2_000)]
)
def test_repeat_removal_matches_brute_force_across_chunk_sizes(
    spark, monkeypatch, length, chunk_bytes
):
    passage = generate_text(0, 60, "ru")
    line = generate_text(1, 12)
    texts = [
        f"{generate_text(n, n % 30)} {passage} {generate_text(-n, n % 7)}"
        for n in range(10, 70)
    ]
    texts += [f"{line}\n{generate_text(n, 25)}" for n in range(100, 160)] + [
        generate_text(2)
    ] * 40
    texts += [replace_random_words(generate_text(3, 300), 4, seed) for seed in range(5)]
    texts += [
        "a" * 5_000,
        "a" * 101,
        "xy" * 51,
        "word " * 900,
        generate_text(4, 20) * 2,
        "",
    ]
    texts += [
        generate_text(5)[:99] + "!",
        generate_text(5)[:99] + "?",
        generate_text(6)[:100],
        generate_text(6)[:100],
    ]
    texts += [generate_text(7)[:60], generate_text(7)[60:120], generate_text(7)[:120]]
    texts = dict(
        zip((np.random.default_rng(0).permutation(len(texts)) - 50).tolist(), texts)
    )

    monkeypatch.setattr(repeats, "CHUNK_BYTES", chunk_bytes)
    multi_task_conf = {
        "spark.sql.adaptive.coalescePartitions.enabled": "false",
        "spark.sql.execution.arrow.maxRecordsPerBatch": "77",
    }
    with changed_settings(spark, multi_task_conf):
        actual = with_repeats_removed(
            make_documents(spark, *texts.items()), length
        ).collect()
    expected = reference_repeats(texts, length)
    assert {row.doc_id: (row.removed, row.kept) for row in actual} == expected


def test_handles_edge_case_rows_and_utf8_boundaries(spark):
    long_text = generate_text(0, 300_000)
    shared_text = generate_text(1, 40)
    rows = [
        (1, None),
        (2, ""),
        (3, long_text),
        (4, f"<{long_text}>"),
        (5, f"é{shared_text}é"),
        (5, f"é{shared_text}é"),
        (6, f"1©{shared_text}è2"),
        (7, shared_text),
        (None, shared_text),
        (8, generate_text(2)),
        (8, generate_text(3) + generate_text(3)),
    ]
    actual = drop_repeats(
        with_conflicting_columns(make_documents(spark, *rows))
    ).collect()
    assert_conflicting_columns_preserved(actual)
    expected_changes = {
        rows[3]: (4, "<>"),
        rows[6]: (6, "12"),
        rows[10]: (8, generate_text(3)),
    }
    expected = [expected_changes.get(row, row) for row in rows if row[0] != 7]
    assert sorted((row[:2] for row in actual), key=repr) == sorted(expected, key=repr)


def test_handles_empty_input(spark):
    deduplicated_df = drop_repeats(make_documents(spark))
    assert (
        deduplicated_df.isEmpty()
        and deduplicated_df.dtypes == make_documents(spark).dtypes
    )
