"""Tests for embedding deduplication, using all-pairs cosine similarity as the reference."""

import numpy as np
import pytest

from tableferry.llm import embedding_duplicates
from tableferry.llm.embedding_duplicates import CellConfig, with_embedding_groups
from tests.llm.support import (
    assert_conflicting_columns_preserved,
    reference_component_labels,
    with_conflicting_columns,
)
from tests.support import create_df

EMBEDDING_SCHEMA = "vec_id long, embedding array<double>, label int"


def l2_normalize(vectors: np.ndarray) -> np.ndarray:
    return vectors / np.linalg.norm(vectors, axis=1, keepdims=True)


def make_vectors_at_cosine(
    vectors: np.ndarray, cosine: float, rng: np.random.Generator
) -> np.ndarray:
    noise = rng.normal(size=vectors.shape)
    orthogonal = l2_normalize(
        noise - vectors * (noise * vectors).sum(axis=1, keepdims=True)
    )
    return cosine * vectors + np.sqrt(1 - cosine**2) * orthogonal


def collect_embedding_groups(
    spark, vectors: np.ndarray, labels: np.ndarray, cell_config: CellConfig
) -> list:
    embeddings_df = create_df(
        spark,
        EMBEDDING_SCHEMA,
        *zip(range(len(vectors)), vectors.tolist(), labels.tolist()),
    )
    return sorted(
        with_embedding_groups(embeddings_df, cells=cell_config)
        .drop("embedding")
        .collect()
    )


def test_dense_cluster_and_chain_match_reference_across_tiles_and_cells(
    spark, monkeypatch
):
    rng = np.random.default_rng(0)
    base_vectors = l2_normalize(rng.normal(size=(300, 16)))
    cluster = make_vectors_at_cosine(base_vectors[[0] * 200], 0.965, rng)
    angles = np.arange(12) * 0.3
    chain = np.pad(
        np.stack([np.cos(angles), np.sin(angles)], axis=1), [(0, 0), (0, 14)]
    )
    vectors = rng.permutation(
        np.vstack([base_vectors, cluster, cluster[:3].repeat(20, axis=0), chain])
    )
    labels = (rng.random(len(vectors)) < 0.1).astype(int)

    adjacency = (vectors @ vectors.T >= 0.93) & (labels[:, None] == labels)
    np.fill_diagonal(adjacency, False)
    expected_components = reference_component_labels(
        range(len(vectors)), np.argwhere(adjacency).tolist()
    )
    monkeypatch.setattr(embedding_duplicates, "BLOCK_ROWS", 64)
    actual = collect_embedding_groups(spark, vectors * 3, labels, CellConfig())
    assert [row.n_links for row in actual] == adjacency.sum(axis=1).tolist()
    assert {row.vec_id: row.component_id for row in actual} == expected_components
    assert {row.vec_id for row in actual if row.kept} == set(
        expected_components.values()
    )


@pytest.mark.parametrize("cosine", [0.995, 0.96])
def test_finds_all_links_in_skewed_data(spark, cosine):
    rng = np.random.default_rng(2)
    base_vectors = l2_normalize(rng.normal(size=(2_000, 64)))
    cluster = make_vectors_at_cosine(base_vectors[[0] * 1_000], cosine, rng)
    vectors = rng.permutation(np.vstack([base_vectors, cluster]))
    actual = collect_embedding_groups(
        spark, vectors, np.zeros(len(vectors), int), CellConfig(rows=32)
    )
    expected = (vectors @ vectors.T >= 0.93).sum(axis=1) - 1
    assert [row.n_links for row in actual] == expected.tolist()


def test_dense_cluster_skips_internal_comparisons_but_links_to_border_vectors(
    spark, monkeypatch
):
    rng = np.random.default_rng(3)
    base_vectors = l2_normalize(rng.normal(size=(400, 64)))
    cluster = make_vectors_at_cosine(base_vectors[[0] * 2_000], 0.99, rng)
    border_vectors = make_vectors_at_cosine(base_vectors[[0] * 30], 0.94, rng)
    vectors = np.vstack([cluster, cluster[:50], border_vectors, base_vectors])
    make_tiles = embedding_duplicates._tiles
    tile_counts = {}

    def record_tile_counts(*args):
        tiles_df = make_tiles(*args)
        tile_counts.update(tiles_df.groupBy("vec_id").count().collect())
        return tiles_df

    monkeypatch.setattr(embedding_duplicates, "BLOCK_ROWS", 64)
    monkeypatch.setattr(embedding_duplicates, "_tiles", record_tile_counts)
    actual = collect_embedding_groups(
        spark, vectors, np.zeros(len(vectors), int), CellConfig()
    )
    expected = (vectors @ vectors.T >= 0.93).sum(axis=1) - 1
    assert [row.n_links for row in actual] == expected.tolist()
    assert {row.component_id for row in actual if row.n_links} == {0}
    assert {tile_counts[vec_id] for vec_id in range(len(cluster))} == {1}


def test_high_recall_and_no_false_positives_near_threshold(spark):
    rng = np.random.default_rng(1)
    base_vectors = l2_normalize(rng.normal(size=(3_000, 64)))
    above_threshold = make_vectors_at_cosine(base_vectors[:2_000], 0.930001, rng)
    below_threshold = make_vectors_at_cosine(base_vectors[2_000:], 0.929999, rng)
    actual = collect_embedding_groups(
        spark,
        np.vstack([base_vectors, above_threshold, below_threshold]),
        np.zeros(6_000, int),
        CellConfig(),
    )
    link_counts = np.array([row.n_links for row in actual])
    assert (
        link_counts.max() == 1
        and link_counts[:2_000].mean() > 0.98
        and not link_counts[2_000:3_000].any()
    )


def test_handles_edge_case_rows(spark):
    invalid_vectors = [
        None,
        [],
        [0.0, -0.0],
        [1.0, None],
        [1.0, float("nan")],
        [1.0, float("-inf")],
    ]
    rows = [
        *((vec_id, vector, 1) for vec_id, vector in enumerate(invalid_vectors * 2)),
        (20, [1.0, 2.0], None),
        (21, [1.0, 2.0], None),
        (None, [1.0, 2.0], 1),
        (30, [1e200, 2e200], 1),
        (31, [1e-200, 2e-200], 1),
        (32, [1.0, 2.0], 1),
        (32, [1.0, 2.0], 1),
        (33, [-1.0, -2.0], 1),
        (34, [1.0, 2.0], 2),
        (40, [1.0, 2.0, 0.0], 1),
        (41, [1.0, 2.0, 0.1], 1),
    ]
    actual = with_embedding_groups(
        with_conflicting_columns(create_df(spark, EMBEDDING_SCHEMA, *rows))
    ).collect()
    assert_conflicting_columns_preserved(actual, "kept", "label")
    assert len(actual) == len(rows)
    expected_by_id = {30: (2, 30), 31: (2, 30), 32: (2, 30), 40: (1, 40), 41: (1, 40)}
    for row in actual:
        assert (row.n_links, row.component_id) == expected_by_id.get(
            row.vec_id, (0, row.vec_id)
        )
        assert row.kept == (row.vec_id not in (31, 32, 41))


def test_handles_empty_input(spark):
    assert with_embedding_groups(create_df(spark, EMBEDDING_SCHEMA)).isEmpty()
