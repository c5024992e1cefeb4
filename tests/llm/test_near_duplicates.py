"""Tests for ProbMinHash and duplicate classes, using all-pairs comparison as the reference."""

import math
from collections import Counter
from itertools import combinations

import numpy as np
import pyarrow as pa
import pytest

from tableferry.llm import near_duplicates
from tableferry.llm.near_duplicates import (
    SimilarityConfig,
    drop_near_duplicates,
    with_duplicate_classes,
)
from tableferry.llm.probminhash import WeightedShingles, generate_arrivals
from tests.llm.support import (
    assert_conflicting_columns_preserved,
    make_documents,
    replace_random_words,
    reference_component_labels,
    generate_text,
    with_conflicting_columns,
)

LINE = generate_text(1, 9) + "\n"
TEXTS = [
    generate_text(0, 60),
    replace_random_words(generate_text(0, 60), 1, 0),
    replace_random_words(generate_text(0, 60), 5, 0),
    generate_text(0, 60) + "\n" + LINE * 30,
    generate_text(0, 30) + "\n" + LINE * 3,
    "again " * 50,
    "two words",
    "",
]


def weights(text: str) -> dict[tuple, float]:
    words = text.lower().split()
    counts = Counter(tuple(words[i : i + 5]) for i in range(max(1, len(words) - 4)))
    return {shingle: 1 + math.log(count) for shingle, count in counts.items()}


def probability_jaccard(x: dict, y: dict) -> float:
    return sum(
        1 / sum(max(x.get(j, 0) / x[i], y.get(j, 0) / y[i]) for j in x | y)
        for i in x.keys() & y.keys()
    )


def test_similarity_bound_and_estimate_agree_with_probability_jaccard():
    shingles = WeightedShingles(pa.array(TEXTS), 5)
    signatures = shingles.signatures(4096)
    for left, right in combinations(range(len(TEXTS)), 2):
        expected = probability_jaccard(weights(TEXTS[left]), weights(TEXTS[right]))
        assert shingles.similarity(left, right) == pytest.approx(expected)
        assert (
            shingles.similarity_bounds(left, np.array([right]))[0] >= expected - 1e-12
        )
        assert np.mean(signatures[left] == signatures[right]) == pytest.approx(
            expected, abs=0.03
        )


def test_early_stopping_does_not_change_signatures():
    batch_signatures = WeightedShingles(pa.array(TEXTS), 5).signatures(16)
    for text, signature in zip(TEXTS, batch_signatures):
        shingles = WeightedShingles(pa.array([text]), 5)
        gaps, registers = generate_arrivals(shingles.hashes, 0, 1000, 16)
        arrival_times = gaps.cumsum(axis=0) / shingles.weights
        min_indices = [
            np.where(registers == i, arrival_times, np.inf).min(axis=0).argmin()
            for i in range(16)
        ]
        assert list(signature) == list(shingles.hashes[min_indices] & 0xFFFF)


def test_duplicate_classes_match_brute_force_with_split_buckets(spark, monkeypatch):
    texts = [
        replace_random_words(generate_text(0, 100), 1 + seed % 3, seed)
        for seed in range(120)
    ]
    for step in range(25):
        texts.append(
            replace_random_words(texts[-1] if step else generate_text(1, 100), 2, step)
        )
    texts += [generate_text(2, 100)] * 90 + [
        generate_text(3, 60) + " " + generate_text(n, 12) for n in range(10, 50)
    ]
    texts = dict(zip(np.random.default_rng(0).permutation(len(texts)).tolist(), texts))
    shingles = {doc_id: weights(text).keys() for doc_id, text in texts.items()}
    edges = [
        (left_id, right_id)
        for (left_id, x), (right_id, y) in combinations(shingles.items(), 2)
        if len(x & y) / len(x | y) >= 0.8
    ]
    expected = reference_component_labels(texts, edges)
    assert 50 < len(set(expected.values())) < 150

    monkeypatch.setattr(near_duplicates, "BLOCK_BYTES", 20_000)
    docs = make_documents(spark, *texts.items())
    actual = with_duplicate_classes(
        docs, SimilarityConfig(bands=30, band_size=4)
    ).collect()
    assert {row.doc_id: row.class_id for row in actual} == expected
    assert all(row.kept == (row.doc_id == row.class_id) for row in actual)


EDGE_CASE_ROWS = [
    (1, None),
    (2, ""),
    (3, " \n"),
    (4, "Two  Wörds"),
    (5, "two WÖRDS"),
    (6, "two other"),
    (7, generate_text(7, 200_000)),
    (8, replace_random_words(generate_text(7, 200_000), 1000, 0)),
    (9, generate_text(9)),
    (9, generate_text(9)),
    (None, generate_text(9)),
    (10, generate_text(10, 13)),
    (11, " ".join([*generate_text(10, 13).split()[:-1], "changed"])),
]


def test_handles_edge_case_rows_and_pair_at_similarity_threshold(spark):
    actual = with_duplicate_classes(
        with_conflicting_columns(make_documents(spark, *EDGE_CASE_ROWS))
    ).collect()
    assert_conflicting_columns_preserved(actual, "kept")
    assert len(actual) == len(EDGE_CASE_ROWS)
    assert {row.doc_id: row.class_id for row in actual if not row.kept} == {
        2: 1,
        3: 1,
        5: 4,
        8: 7,
        11: 10,
    }


def test_handles_empty_input(spark):
    deduplicated_df = drop_near_duplicates(make_documents(spark))
    assert (
        deduplicated_df.isEmpty()
        and deduplicated_df.dtypes == make_documents(spark).dtypes
    )


def test_variants_similar_only_to_original_skip_tiled_comparison(spark, monkeypatch):
    original = generate_text(7, 300)
    texts = [
        *(replace_random_words(original, 5, seed) for seed in range(200)),
        original,
    ]
    find_mixed_buckets = near_duplicates._mixed_buckets
    mixed_buckets = []

    def record_mixed_buckets(members):
        mixed_buckets.extend(find_mixed_buckets(members).collect())
        return find_mixed_buckets(members)

    monkeypatch.setattr(near_duplicates, "_mixed_buckets", record_mixed_buckets)
    actual = with_duplicate_classes(make_documents(spark, *enumerate(texts))).collect()
    assert {row.class_id for row in actual} == {0} and not mixed_buckets
