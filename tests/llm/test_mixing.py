"""Tests for mixing targets and hash thresholds, using a per-source hash sort as the reference."""

import random
from collections import Counter

import pytest
from pyspark.sql.functions import lit, shiftrightunsigned, xxhash64

from tableferry.llm import mixing
from tableferry.llm.queries import compute_standard_mix_thresholds
from tests.llm.support import (
    assert_conflicting_columns_preserved,
    make_documents,
    with_conflicting_columns,
)
from tests.support import create_df

SOURCE_SCHEMA = "source string, source_size long, weight double"
TARGET_SCHEMA = "source string, source_size long, target double"


@pytest.mark.parametrize(
    ("share", "targets"),
    [
        (0.1, [20, 20, 60, 0, 0]),
        (1.0, [20, 200, 780, 0, 0]),
        (5.0, [20, 200, 1600, 0, 0]),
    ],
)
def test_targets_redistribute_excess_above_repeat_cap(spark, share, targets):
    rows = [
        ("a", 10, 3),
        ("b", 100, 1),
        (None, 800, 3),
        ("empty", 0, 9),
        ("unwanted", 90, None),
    ]
    actual = mixing.with_targets(
        create_df(spark, SOURCE_SCHEMA, *rows), share, most_repeats=2
    ).collect()
    expected = {source: target for (source, *_), target in zip(rows, targets)}
    assert {row.source: row.target for row in actual} == pytest.approx(expected)


def test_thresholds_select_nested_samples_in_hash_order(spark):
    rng = random.Random(0)
    sources = ["hot"] * 8 + ["cold", None]
    rows = [(n, rng.choice(sources), rng.choice([0, 1, 20, 500])) for n in range(8_000)]
    sizes = create_df(spark, "doc_id long, source string, size long", *rows)
    totals = {
        source: sum(size for _, row_source, size in rows if row_source == source)
        for source in sources
    }
    fractions = (0, 0.3, 0.31, 1, 1.7)
    target_rows = [
        (source, total, total * fraction)
        for source, total in totals.items()
        for fraction in fractions
    ]

    thresholds = mixing.compute_hash_thresholds(
        sizes, create_df(spark, TARGET_SCHEMA, *target_rows), seed=5
    )
    sort_key = shiftrightunsigned(xxhash64(lit(5), "doc_id"), 1)
    copy_counts_df = mixing.with_copy_counts(
        sizes.filter("size > 0"), thresholds, seed=5
    )
    actual = copy_counts_df.orderBy(sort_key).collect()
    for source, total, target in target_rows:
        source_rows = [
            row for row in actual if (row.source, row.target) == (source, target)
        ]
        full_passes, remaining = divmod(target, total)
        for row in source_rows:
            assert row.copies == full_passes + (remaining > row.size / 2)
            remaining -= row.size
        assert (
            source_rows
            and abs(sum(row.size * row.copies for row in source_rows) - target) <= 250
        )


def test_resampling_preserves_edge_case_row_values(spark):
    rows = [
        (1, "a\tb\x0bc\xa0d\r\n", None, "é"),
        (2, None, None, "wordless"),
        (3, "", None, "wordless"),
        (4, "one two", None, None),
        (4, "one two", None, None),
        (None, "three", None, None),
        (5, "word " * 400_000, None, "long"),
    ]
    docs = with_conflicting_columns(make_documents(spark, *rows))
    sizes = mixing.compute_document_sizes(docs)
    assert sorted(row.size for row in sizes.collect()) == [0, 0, 1, 2, 2, 3, 400_000]
    actual = mixing.resample_documents(
        docs, compute_standard_mix_thresholds(sizes)
    ).collect()
    assert_conflicting_columns_preserved(actual)
    assert Counter(row[:4] for row in actual) == {
        rows[0]: 2,
        rows[3]: 4,
        rows[5]: 2,
        rows[6]: 1,
    }


def test_handles_empty_input(spark):
    docs = make_documents(spark)
    assert mixing.resample_documents(
        docs, compute_standard_mix_thresholds(mixing.compute_document_sizes(docs))
    ).isEmpty()
