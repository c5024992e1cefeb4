"""Spherical k-means for clustering vectors into cells by cosine similarity."""

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, posexplode

from tableferry.llm.frames import Materializer, hash_to_uniform, with_computed_columns

NO_CORE = -1

_DOT_PRODUCTS_PER_BATCH = 1 << 21
# Upper bound on the floating-point error in a computed angle.
_ROUNDING_TOLERANCE = 1e-6


def normalize_vectors(vectors: pa.Array) -> np.ndarray:
    """L2-normalize finite, non-zero vectors of equal dimension into a float64 matrix."""
    matrix = vectors.flatten().to_numpy().astype(float).reshape(len(vectors), -1)
    matrix /= np.abs(matrix).max(axis=1, keepdims=True)
    return matrix / np.linalg.norm(matrix, axis=1, keepdims=True)


def _to_list_array(matrix: np.ndarray) -> pa.Array:
    return pa.ListArray.from_arrays(
        np.arange(len(matrix) + 1) * matrix.shape[1], matrix.ravel()
    )


def _find_nearest_centroids(
    vectors: np.ndarray, centroids: np.ndarray, k: int
) -> np.ndarray:
    """Return the indices of the ``k`` most similar centroids for each vector."""
    block_size = max(1, _DOT_PRODUCTS_PER_BATCH // len(centroids))
    blocks = (
        vectors[start : start + block_size].astype(np.float32)
        for start in range(0, len(vectors), block_size)
    )
    top_k = [
        np.argpartition(block @ centroids.T, -k)[:, -k:].copy() for block in blocks
    ]
    return np.concatenate(top_k)


def _sum_vectors_by_cell(
    batches: Iterator[pa.RecordBatch], centroids: Broadcast
) -> Iterator[pa.RecordBatch]:
    sums = np.zeros(centroids.value.shape)
    for batch in batches:
        vectors = normalize_vectors(batch["embedding"])
        np.add.at(
            sums, _find_nearest_centroids(vectors, centroids.value, 1)[:, 0], vectors
        )
    cells = np.flatnonzero(sums.any(axis=1))
    yield pa.record_batch({"cell": cells, "sums": _to_list_array(sums[cells])})


def _drop_nearby_seeds(seeds: np.ndarray, min_angle: float) -> np.ndarray:
    """Drop seeds that are within ``min_angle`` of an earlier seed."""
    block_size = max(1, _DOT_PRODUCTS_PER_BATCH // len(seeds))
    drop_masks = []
    for start in range(0, len(seeds), block_size):
        is_near = seeds[start : start + block_size] @ seeds[
            : start + block_size
        ].T >= np.cos(min(min_angle, np.pi))
        drop_masks.append(np.tril(is_near, start - 1).any(axis=1))
    return seeds[~np.concatenate(drop_masks)]


def fit_centroids(
    vectors: DataFrame,
    max_cells: int,
    sample_size: int,
    iterations: int,
    min_seed_angle: float,
    store: Materializer,
) -> np.ndarray:
    """Fit up to ``max_cells`` unit centroids to rows of ``vec_id`` and fixed-size ``embedding``.

    Training uses a deterministic sample of about ``sample_size`` rows that stays on the executors.
    Seeds are more than ``min_seed_angle`` apart. Otherwise a large group of near-duplicates would
    receive seeds in proportion to its size and be split across cells that are never compared.
    """
    sc = vectors.sparkSession.sparkContext
    sampled_rows = vectors.select("embedding", hash_to_uniform("vec_id").alias("draw"))
    sampled_rows = sampled_rows.filter(col("draw") * vectors.count() < sample_size)
    sample = store(sampled_rows.hint("rebalance", "draw"))
    seeds = sample.orderBy("draw").limit(max_cells).toArrow()["embedding"]
    centroids = _drop_nearby_seeds(
        normalize_vectors(seeds.combine_chunks()).astype(np.float32), min_seed_angle
    )
    for _ in range(iterations):
        broadcast_centroids = sc.broadcast(centroids)
        sum_partition = partial(_sum_vectors_by_cell, centroids=broadcast_centroids)
        totals = (
            sample.mapInArrow(sum_partition, "cell long, sums array<double>")
            .select("cell", posexplode("sums").alias("axis", "part"))
            .groupBy("cell", "axis")
            .agg(F.sum("part").alias("sum"))
            .toArrow()
        )
        broadcast_centroids.destroy()
        sums = np.zeros(centroids.shape)
        sums[totals["cell"].to_numpy(), totals["axis"].to_numpy()] = totals[
            "sum"
        ].to_numpy()
        # Keep the previous centroid if a cell is empty or its vectors sum to zero.
        norms = np.linalg.norm(sums, axis=1, keepdims=True)
        centroids = np.divide(sums, norms, out=centroids.astype(float), where=norms > 0)
        centroids = centroids.astype(np.float32)
    return centroids


def _compute_cell_assignments(
    vectors: np.ndarray, centroids: np.ndarray, num_probes: int, radius: float
) -> list:
    cells = _find_nearest_centroids(vectors, centroids, num_probes)
    cell_centroids = centroids[cells].astype(float)
    cosines = np.einsum("ra,rca->rc", vectors, cell_centroids) / np.linalg.norm(
        cell_centroids, axis=2
    )
    angles = np.arccos(cosines.clip(-1, 1))
    nearest_cell = np.take_along_axis(
        cells, angles.argmin(axis=1, keepdims=True), axis=1
    )
    min_angle = angles.min(axis=1, keepdims=True)
    core = np.where(
        min_angle <= radius / 2 - _ROUNDING_TOLERANCE, nearest_cell, NO_CORE
    ).ravel()
    near_cores = np.where(angles <= 1.5 * radius + _ROUNDING_TOLERANCE, cells, NO_CORE)
    # Any neighbor within the radius has its nearest centroid within this angle of the vector.
    cells = np.where(
        angles <= min_angle + 2 * radius + _ROUNDING_TOLERANCE, cells, nearest_cell
    )
    return [_to_list_array(cells), core, _to_list_array(near_cores)]


def with_cells(
    vectors: DataFrame, centroids: np.ndarray, num_probes: int, radius: float
) -> DataFrame:
    """Add the ``cells`` to search for neighbors within the angle ``radius`` of each ``embedding``.

    These are the ``num_probes`` nearest cells, with any too distant to contain a neighbor replaced
    by the nearest. ``core`` is the nearest cell if its centroid is within half the radius, else
    ``NO_CORE``, so all vectors in a core are neighbors of each other. ``near_cores`` lists the
    probed cells whose cores may contain a neighbor.
    """
    broadcast_centroids = vectors.sparkSession.sparkContext.broadcast(centroids)
    num_probes = min(num_probes, len(centroids))

    def assign_cells(batches: Iterator[pa.Array]) -> Iterator[list]:
        return (
            _compute_cell_assignments(
                normalize_vectors(batch), broadcast_centroids.value, num_probes, radius
            )
            for batch in batches
        )

    schema = "cells array<long>, core long, near_cores array<long>"
    return with_computed_columns(vectors, col("embedding"), assign_cells, schema)
