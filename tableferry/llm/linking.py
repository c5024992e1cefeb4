"""Connected components of an id graph, computed by contracting edges within each partition."""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, min_by

from tableferry.llm.frames import Materializer
from tableferry.llm.hashing import mix64
from tableferry.operators.skew import skew_aware_join

LINKS_AT_ONCE = 500_000


def find_local_components(size: int, left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Map each node in ``range(size)`` to the smallest node in its connected component."""
    roots = np.arange(size)
    while len(left):
        np.minimum.at(roots, np.maximum(left, right), np.minimum(left, right))
        while not np.array_equal(roots, grandparents := roots[roots]):
            roots = grandparents
        is_unmerged = roots[left] != roots[right]
        left = roots[left[is_unmerged]]
        right = roots[right[is_unmerged]]
    return roots


def _build_spanning_forest(links: list[pa.RecordBatch]) -> pa.RecordBatch:
    """Map each endpoint to its root, the node with the lowest hash in its local component."""
    table = pa.Table.from_batches(links)
    endpoints = np.concatenate([table["node"].to_numpy(), table["other"].to_numpy()])
    hashes = mix64(endpoints.view(np.uint64)).view(np.int64)
    ranks, first_indices, inverse = np.unique(
        hashes, return_index=True, return_inverse=True
    )
    nodes = endpoints[first_indices]
    roots = find_local_components(len(ranks), *inverse.reshape(2, -1))
    return pa.record_batch({"node": nodes, "root": nodes[roots], "rank": ranks[roots]})


def _iter_spanning_forests(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    buffer: list[pa.RecordBatch] = []
    for batch in batches:
        buffer.append(batch)
        if sum(map(len, buffer)) >= LINKS_AT_ONCE:
            yield _build_spanning_forest(buffer)
            buffer = []
    if buffer:
        yield _build_spanning_forest(buffer)


def _label_components(links: DataFrame, store: Materializer) -> DataFrame:
    symmetric_links = links.selectExpr(
        "stack(2, node, other, other, node) AS (node, other)"
    )
    forests = store(
        symmetric_links.hint("rebalance", "node").mapInArrow(
            _iter_spanning_forests, "node long, root long, rank long"
        )
    )
    labels = store(
        forests.groupBy("node").agg(
            min_by("root", "rank").alias("label"),
            (F.min("root") != F.max("root")).alias("is_split"),
        )
    )
    split_nodes = labels.filter("is_split")
    if split_nodes.isEmpty():
        return labels.select("node", "label")
    root_links = forests.join(split_nodes, "node").filter("root <> label")
    root_labels = _label_components(
        root_links.selectExpr("root AS node", "label AS other").distinct(), store
    )
    return labels.join(root_labels.toDF("label", "later"), "label", "left").select(
        "node", coalesce("later", "label").alias("label")
    )


def find_connected_components(links: DataFrame, store: Materializer) -> DataFrame:
    """Return each linked ``node`` with the minimum id in its component as ``least``.

    ``links`` is an edge list with columns ``node`` and ``other``. Each task reduces its edges to a
    spanning forest. Trees that share a node get an edge between their roots, and those edges feed
    the next iteration. Roots have the lowest hash among their neighbours, so each iteration leaves
    only a fraction of the nodes, even on a long chain. The edges of a high-degree node are spread
    across tasks, and no task buffers more than about ``LINKS_AT_ONCE`` edges.
    """
    labels = _label_components(links.filter("node <> other"), store)
    min_ids = labels.groupBy("label").agg(F.min("node").alias("least"))
    return skew_aware_join(labels, min_ids, "label", "inner").select("node", "least")
