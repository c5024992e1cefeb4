"""Tests for one-permutation hashing against a Python reference and exact Jaccard similarity."""

import numpy as np
import pytest
from pyspark.sql.functions import col, expr
from xxhash import xxh64_intdigest

from tableferry.llm.fingerprints import (
    OnePermutationHasher,
    fingerprint_to_hex,
    with_fingerprints,
)
from tests.llm.support import (
    assert_conflicting_columns_preserved,
    make_documents,
    replace_random_words,
    generate_text,
    with_conflicting_columns,
)
from tests.support import get_executed_plan, create_df


def spark_hash(*parts: bytes) -> int:
    hash_value = 42
    for part in parts:
        hash_value = xxh64_intdigest(part, hash_value)
    return hash_value


def make_shingles(text: str) -> set[tuple]:
    words = text.lower().encode().split()
    return {tuple(words[start : start + 5]) for start in range(max(1, len(words) - 4))}


def reference_fingerprint(text: str) -> str:
    """Compute the default fingerprint: 128 bins in signed hash order, one hex digit per bin."""
    bins: dict[int, int] = {}
    for hash_value in sorted(spark_hash(*shingle) for shingle in make_shingles(text)):
        bins.setdefault(hash_value >> 57 ^ 64, hash_value)
    digits = []
    for bin_index in range(128):
        index_bytes = bin_index.to_bytes(4, "little")
        probe = spark_hash(index_bytes)
        stride = spark_hash(index_bytes, index_bytes) | 1
        while probe % 128 not in bins:
            probe += stride
        densified_hash = spark_hash(
            bins[probe % 128].to_bytes(8, "little"), index_bytes
        )
        digits.append(f"{bins.get(bin_index, densified_hash) & 15:x}")
    return "".join(digits)


def test_fingerprints_match_reference_for_typical_and_edge_case_rows(spark):
    texts = [
        None,
        "",
        " \n",
        "Öne",
        generate_text(0, 7),
        generate_text(1, 300),
        generate_text(1, 300),
        generate_text(2, 150_000),
    ]
    docs_df = with_fingerprints(
        with_conflicting_columns(
            make_documents(spark, *((None, text) for text in texts))
        )
    )
    actual = docs_df.withColumn(
        "fingerprint", fingerprint_to_hex(col("fingerprint"))
    ).collect()
    assert_conflicting_columns_preserved(actual)
    assert [row.fingerprint for row in actual] == [
        reference_fingerprint(text or "") for text in texts
    ]
    assert with_fingerprints(make_documents(spark)).isEmpty()


@pytest.mark.parametrize(
    "form",
    [
        OnePermutationHasher(),
        OnePermutationHasher(256, 1),
        OnePermutationHasher(64, 16),
    ],
)
def test_similarity_estimate_is_unbiased_for_dense_and_sparse_bins(spark, form):
    cases = enumerate([(600, 40), (12, 1)] * 60)
    pairs = [
        (
            generate_text(seed, size),
            replace_random_words(generate_text(seed, size), edits, seed),
        )
        for seed, (size, edits) in cases
    ]
    pairs_df = create_df(spark, "one string, other string", *pairs, ("same", "SAME"))
    similarity = form.likeness(
        *(form.fingerprint(col(column)) for column in pairs_df.columns)
    )
    *estimates, identical_estimate = (
        value for (value,) in pairs_df.select(similarity).collect()
    )
    exact_jaccard = [
        len(make_shingles(a) & make_shingles(b))
        / len(make_shingles(a) | make_shingles(b))
        for a, b in pairs
    ]
    errors = (np.array(estimates) - exact_jaccard).reshape(-1, 2)
    assert (
        identical_estimate == 1
        and np.abs(errors.mean(axis=0)).max() < 0.025
        and errors.std() < 0.08
    )


def test_distinct_single_words_have_low_similarity(spark):
    hasher = OnePermutationHasher()
    left, right = (hasher.fingerprint(expr(f"'{prefix}' || id")) for prefix in "ab")
    similarity_df = spark.range(100).select(hasher.likeness(left, right))
    assert (
        0 <= min(similarity_df.collect())[0] and max(similarity_df.collect())[0] < 0.15
    )
    assert not any(
        operator in get_executed_plan(similarity_df)
        for operator in ("Python", "Arrow", "Exchange")
    )


@pytest.mark.parametrize(("bins", "bits"), [(100, 4), (128, 3), (16, 2), (64, 64)])
def test_rejects_configs_that_cannot_be_packed_into_whole_words(bins, bits):
    with pytest.raises(ValueError):
        OnePermutationHasher(bins, bits)
