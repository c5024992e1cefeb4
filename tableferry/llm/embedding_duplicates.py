"""Group near-duplicate embeddings by searching within spherical k-means cells.

Identical vectors are deduplicated first. Each distinct vector is assigned to several of its nearest
cells, so pairs near a cell boundary are still compared. Pairwise comparison runs in tiles of
bounded size, regardless of cell size. A tile emits one row per linked vector rather than one per
pair (cf. Abbas et al., "SemDeDup", 2023).

A cell's *core* holds the vectors close enough to the centroid that, by the triangle inequality, all
pairs of them are linked. Those links are counted without comparing vectors, and a large core is
compared only with its *fringe*, the non-core vectors close enough to link to it. A dense cluster of
near-duplicates therefore takes linear time.
"""

from dataclasses import dataclass
from math import acos, ceil

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    coalesce,
    col,
    count,
    count_if,
    explode,
    greatest,
    least,
    lit,
    struct,
)

from tableferry.llm.frames import Materializer, materialize, with_lookup, workspace
from tableferry.llm.linking import find_local_components, find_connected_components
from tableferry.llm.spherical_kmeans import (
    NO_CORE,
    fit_centroids,
    normalize_vectors,
    with_cells,
)
from tableferry.operators.skew import skew_aware_join

BLOCK_ROWS = 1024

_CELL = ("label", "axes", "cell")
_CORE = ("label", "axes", "core")
_COMPARISON_COLUMNS = ("vec_id", "embedding", "copies", "cells", "core", "block")
_IS_VALID_EMBEDDING = """vec_id IS NOT NULL AND label IS NOT NULL AND exists(embedding, x -> x <> 0)
    AND forall(embedding, x -> coalesce(abs(x) < double('Infinity'), false))"""


@dataclass(frozen=True)
class CellConfig:
    """Settings for partitioning vectors into k-means cells.

    Attributes:
        probes: Number of cells each vector is assigned to. Higher values improve recall.
        rows: Target cell size for the most frequent label.
        sample_rows: Number of vectors sampled per cell to fit the centroids.
        passes: Number of k-means iterations.
        spacing: Minimum angle between initial centroids, as a multiple of the maximum link angle.
            A cluster denser than this stays in one cell, so none of its links are missed.
        most_values: Maximum total number of values in the broadcast centroids. Once it is reached,
            cells grow beyond the target size.
    """

    probes: int = 4
    rows: int = 256
    sample_rows: int = 64
    passes: int = 4
    spacing: float = 1.5
    most_values: int = 1 << 23


def _assign_cells(
    vectors: DataFrame, threshold: float, cells: CellConfig, store: Materializer
) -> DataFrame:
    """Assign vectors to cells, using cell 0 if their dimension differs from the largest group's."""
    no_core_sql = f"{NO_CORE}L"
    single_cell_df = vectors.selectExpr(
        "*",
        "array(0L) AS cells",
        f"{no_core_sql} AS core",
        f"array({no_core_sql}) AS near_cores",
    )
    group_counts = vectors.groupBy("label", "axes").count()
    (largest_group,) = group_counts.agg(F.max(struct("count", "axes"))).first()
    if largest_group is None:
        return single_cell_df
    group_size, dim = largest_group
    num_cells = max(
        1, min(ceil(group_size * cells.probes / cells.rows), cells.most_values // dim)
    )
    main_dim_df = vectors.filter(col("axes") == dim)
    max_angle = acos(threshold)
    sample_rows = num_cells * cells.sample_rows
    centroids = fit_centroids(
        main_dim_df,
        num_cells,
        sample_rows,
        cells.passes,
        cells.spacing * max_angle,
        store,
    )
    other_dims_df = single_cell_df.filter(col("axes") != dim)
    return store(
        with_cells(main_dim_df, centroids, cells.probes, max_angle).unionByName(
            other_dims_df
        )
    )


def _compare_tile(key: tuple, tile: pa.Table, threshold: float) -> pa.Table:
    """Compare two blocks and return each linked vector's link count and local component ``root``.

    The link count includes every exact duplicate of a neighbor.
    """
    *_, cell, low, high = (part.as_py() for part in key)
    blocks, copies, cores = (
        tile[name].to_numpy() for name in ("block", "copies", "core")
    )
    vectors = normalize_vectors(tile["embedding"].combine_chunks())
    left = np.flatnonzero(blocks == low)
    right = np.flatnonzero(blocks == high)
    is_link = vectors[left] @ vectors[right].T >= threshold
    is_link &= (cores[left, None] != cores[right]) | (cores[right] == NO_CORE)
    src, dst = np.nonzero(np.triu(is_link, 1) if low == high else is_link)
    src, dst = left[src], right[dst]

    # A pair that shares several cells is counted only in the lowest-numbered one.
    probes = tile["cells"].combine_chunks().flatten().to_numpy().reshape(len(tile), -1)
    for probe in probes.T:
        is_new = (probe[src] >= cell) | (probe[src, None] != probes[dst]).all(axis=1)
        src, dst = src[is_new], dst[is_new]

    link_counts = np.bincount(
        np.append(src, dst), copies[np.append(dst, src)], len(tile)
    )
    roots = tile["vec_id"].take(find_local_components(len(tile), src, dst))
    result = pa.table(
        {"vec_id": tile["vec_id"], "links": link_counts.astype(np.int64), "root": roots}
    )
    return result.filter(link_counts > 0)


def _find_links_in_cores(vectors: DataFrame, store: Materializer) -> DataFrame:
    """Return the in-core link count (including copies) and ``root`` of each vector sharing a core."""
    members = vectors.filter(col("core") != NO_CORE).select(*_CORE, "vec_id", "copies")
    core_stats = members.groupBy(*_CORE).agg(
        F.sum("copies").alias("total"),
        F.min("vec_id").alias("root"),
        count("*").alias("size"),
    )
    joined_df = skew_aware_join(
        members, store(core_stats.filter("size > 1")), _CORE, "inner"
    )
    return joined_df.selectExpr("vec_id", "total - copies AS links", "root")


def _split_cells_into_blocks(members: DataFrame) -> DataFrame:
    """Count each cell's blocks ``inside`` a large core, in its ``fringe``, and ``outside`` it."""
    core_size = count_if("in_core")
    is_large = (core_size > BLOCK_ROWS).cast("int")
    region_sizes = {
        "inside": is_large * core_size,
        "fringe": is_large * (count_if("near_core") - core_size),
        "outside": count("*") - is_large * core_size,
    }
    block_counts = (
        F.ceil(size / BLOCK_ROWS).alias(name) for name, size in region_sizes.items()
    )
    return (
        members.groupBy(*_CELL)
        .agg(*block_counts, count("*").alias("size"))
        .filter("size > 1")
    )


def _tiles(vectors: DataFrame, store: Materializer) -> DataFrame:
    """Replicate each vector to every block pair (``low``, ``high``) that includes its ``block``."""
    members = vectors.withColumn("cell", explode(array_distinct("cells"))).selectExpr(
        "* EXCEPT (near_cores)",
        "core = cell AS in_core",
        "array_contains(near_cores, cell) AS near_core",
    )
    # Each region of a cell is a pair of SQL expressions: (first block, number of blocks).
    outside = ("0", "outside")
    fringe = ("outside", "fringe")
    inside = ("outside + fringe", "inside")

    def build_pairing_sql(
        condition: str, region: tuple[str, str], partner_region: tuple[str, str]
    ) -> str:
        block = f"{region[0]} + pmod(xxhash64(vec_id), {region[1]}) AS block"
        partners = f"sequence({partner_region[0]}, {partner_region[0]} + {partner_region[1]} - 1) AS partners"
        return f"if({condition}, struct({block}, {partners}), NULL)"

    pairings = (
        build_pairing_sql("inside = 0 OR NOT in_core", outside, outside),
        build_pairing_sql("fringe > 0 AND near_core AND NOT in_core", fringe, inside),
        build_pairing_sql("fringe > 0 AND in_core", inside, fringe),
    )
    return (
        members.join(store(_split_cells_into_blocks(members)), list(_CELL))
        .selectExpr("*", f"inline(array({', '.join(pairings)}))")
        .select(*_CELL, *_COMPARISON_COLUMNS, explode("partners").alias("partner"))
        .withColumns(
            {"low": least("block", "partner"), "high": greatest("block", "partner")}
        )
    )


def _find_links_in_cells(
    vectors: DataFrame, threshold: float, store: Materializer
) -> DataFrame:
    def compare(key: tuple[pa.Scalar, ...], tile: pa.Table) -> pa.Table:
        return _compare_tile(key, tile, threshold)

    tiles = _tiles(vectors, store).groupBy(*_CELL, "low", "high")
    tile_links = tiles.applyInArrow(compare, "vec_id long, links long, root long")
    return tile_links.union(_find_links_in_cores(vectors, store))


def with_embedding_groups(
    embeddings: DataFrame, threshold: float = 0.93, cells: CellConfig = CellConfig()
) -> DataFrame:
    """Group near-duplicate embeddings, adding ``n_links``, ``component_id`` and ``kept``.

    The input must have ``vec_id``, ``embedding`` and ``label`` columns. Two vectors are linked if
    they have the same label and dimension, share a cell, and have a cosine similarity of at least
    ``threshold`` in double precision. Each group is a connected component identified by its minimum
    id, and that vector is kept.

    A row has no links if its id or label is null, or if its vector is null, empty, all zeros or
    contains a null or non-finite value. Rows with the same id are deduplicated to the greatest
    valid (label, embedding) and all get the same result.
    """
    with workspace(embeddings.sparkSession) as store:
        vectors = store(
            embeddings.select(col("vec_id").cast("long"), "label", "embedding")
            .filter(_IS_VALID_EMBEDDING)
            .groupBy("vec_id")
            .agg(F.max(struct("label", "embedding")).alias("row"))
            .select("vec_id", "row.*")
        )
        distinct_vectors = store(
            vectors.groupBy("label", "embedding")
            .agg(F.min("vec_id").alias("vec_id"), count("*").alias("copies"))
            .withColumn("axes", F.size("embedding"))
        )
        assigned_vectors = _assign_cells(distinct_vectors, threshold, cells, store)
        linked_vectors = store(_find_links_in_cells(assigned_vectors, threshold, store))
        link_counts = linked_vectors.groupBy("vec_id").agg(
            F.sum("links").alias("links")
        )
        components = find_connected_components(
            linked_vectors.selectExpr("vec_id AS node", "root AS other"), store
        )
        duplicates = (
            distinct_vectors.join(
                link_counts.join(components.toDF("vec_id", "least"), "vec_id"),
                "vec_id",
                "left",
            )
            .selectExpr(
                "label",
                "embedding",
                "copies - 1 + coalesce(links, 0) AS n_links",
                "coalesce(least, vec_id) AS component_id",
            )
            .filter("n_links > 0")
        )
        lookup_df = materialize(
            vectors.join(duplicates, ["label", "embedding"]).drop("label", "embedding")
        )

    vec_id = col("vec_id")
    return (
        with_lookup(embeddings, lookup_df, vec_id=vec_id)
        .withColumn("n_links", coalesce("n_links", lit(0)))
        .withColumn("component_id", coalesce("component_id", vec_id))
        .withColumn("kept", vec_id.eqNullSafe(col("component_id")))
    )
