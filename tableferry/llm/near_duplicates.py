"""Near-duplicate detection using ProbMinHash, LSH banding and exact verification.

Two texts are linked if their signatures match in a full band and their exact similarity meets the
threshold. A duplicate class is a connected component of these links. Buckets are never capped or
expanded into all their pairs:

1. Identical texts are deduplicated before banding.
2. Each text is verified against the pivot (most central text) of each of its buckets, which links
   a group of near duplicates in time linear in its size.
3. If a bucket still contains several classes, the texts outside its largest class are compared
   with all its texts, in bounded-size tiles that return only the links that merge two classes.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from math import sqrt

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    ceil,
    coalesce,
    col,
    count,
    expr,
    lit,
    min_by,
    octet_length,
    posexplode,
    sha2,
    struct,
    substring,
    unhex,
    xxhash64,
)

from tableferry.llm.batches import (
    to_binary_array,
    flat_bytes,
    iter_sub_batch_slices,
    iter_text_sub_batches,
)
from tableferry.llm.frames import (
    Materializer,
    materialize,
    text_or_empty,
    with_computed_columns,
    with_lookup,
    workspace,
)
from tableferry.llm.linking import find_connected_components
from tableferry.llm.probminhash import REGISTER, WeightedShingles
from tableferry.operators.skew import skew_aware_join

BLOCK_BYTES = 1 << 20

_LINK_SCHEMA = "node long, other long"
_ROUNDING_TOLERANCE = 1e-9
# A pair is not verified if its estimate is this many standard deviations below the threshold.
_MAX_STD_DEVIATIONS = 5


@dataclass(frozen=True)
class SimilarityConfig:
    """Similarity threshold, shingle size and LSH parameters for near-duplicate detection.

    A pair of similarity ``s`` shares a band with probability ``1 - (1 - s ** band_size) ** bands``:
    by default 0.9993 at the threshold and 0.99999 at 0.85.
    """

    threshold: float = 0.8
    shingle_words: int = 5
    bands: int = 24
    band_size: int = 6

    @property
    def registers(self) -> int:
        return self.bands * self.band_size

    @property
    def least_estimate(self) -> float:
        variance = self.threshold * (1 - self.threshold) / self.registers
        return self.threshold - _MAX_STD_DEVIATIONS * sqrt(variance)

    def is_reached(self, similarity: np.ndarray | float) -> np.ndarray | bool:
        return similarity >= self.threshold - _ROUNDING_TOLERANCE


def with_signatures(
    docs: DataFrame, config: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Add a ProbMinHash ``signature`` of two bytes per register. Null text is treated as empty."""

    def compute_signatures(batches: Iterator[pa.Array]) -> Iterator[list]:
        for texts in iter_text_sub_batches(batches):
            signatures = WeightedShingles(texts, config.shingle_words).signatures(
                config.registers
            )
            yield [
                to_binary_array(
                    signatures.ravel(),
                    np.arange(len(signatures) + 1) * config.registers,
                )
            ]

    return with_computed_columns(
        docs, text_or_empty(), compute_signatures, "signature binary"
    )


def _assign_lsh_buckets(
    unique_docs: DataFrame, config: SimilarityConfig, store: Materializer
) -> DataFrame:
    """Return one row per text and non-singleton LSH ``bucket``, with the bucket's ``size``."""
    band_bytes = config.band_size * REGISTER.itemsize
    bucket_keys = (
        xxhash64(lit(band), substring("signature", 1 + band * band_bytes, band_bytes))
        for band in range(config.bands)
    )
    entries = unique_docs.select(
        "doc_id", posexplode(array(*bucket_keys)).alias("band", "bucket")
    )
    buckets = entries.groupBy("bucket").agg(count("*").alias("size"))
    return entries.join(store(buckets.filter("size > 1")), "bucket")


def _build_pivot_pairs(members: DataFrame, collision_counts: DataFrame) -> DataFrame:
    """Pair each text (``node``) with the pivot (``other``) of each of its buckets.

    The pivot is the member with the most collisions (``company``) across all its buckets. Among
    many edits of a text, which may not be similar to each other, this selects the original.
    """
    pivot = min_by("doc_id", struct(-col("company"), "doc_id")).alias("other")
    pivots = members.join(collision_counts, "doc_id").groupBy("bucket").agg(pivot)
    pairs = skew_aware_join(members, pivots, "bucket", "inner").selectExpr(
        "doc_id AS node", "other"
    )
    return pairs.filter("node <> other").distinct()


def _verify_pivot_pairs(
    pairs: DataFrame, candidates: DataFrame, config: SimilarityConfig
) -> DataFrame:
    def verify_pairs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row_slice in iter_sub_batch_slices(
                flat_bytes(batch["text"])[1] + flat_bytes(batch["model"])[1]
            ):
                pairs = batch[row_slice]
                texts = pa.concat_arrays(
                    [pairs["text"], pairs["model"]]
                ).dictionary_encode()
                shingles = WeightedShingles(texts.dictionary, config.shingle_words)
                similarities = map(
                    shingles.similarity, *texts.indices.to_numpy().reshape(2, -1)
                )
                is_link = config.is_reached(np.fromiter(similarities, float))
                yield pairs.select(["node", "other"]).filter(is_link)

    return (
        pairs.join(candidates.selectExpr("doc_id AS other", "text AS model"), "other")
        .join(candidates.selectExpr("doc_id AS node", "text"), "node")
        .mapInArrow(verify_pairs, _LINK_SCHEMA)
    )


def _find_links_in_tile(
    tile: pa.Table, config: SimilarityConfig
) -> Iterator[tuple[int, int]]:
    """Compare a tile's query rows (``is_seeker``) with the rest; yield links that merge classes."""
    doc_ids = tile["doc_id"].to_numpy()
    class_ids = tile["class_id"].to_numpy().copy()
    is_query = tile["is_seeker"].to_numpy()
    is_outside = tile["is_outside"].to_numpy()
    signatures = flat_bytes(tile["signature"].combine_chunks())[0].reshape(
        len(tile), -1
    )
    # A pair that collides in several bands is compared only in the first one.
    bands = signatures.view(f"S{config.band_size * REGISTER.itemsize}")
    earlier_bands = np.unique(bands[:, : tile["band"][0].as_py()], return_inverse=True)[
        1
    ]
    signatures = signatures.view(REGISTER)
    target_rows = np.flatnonzero(~is_query)
    shingles = None

    for row in np.flatnonzero(is_query):
        candidates = target_rows[class_ids[target_rows] != class_ids[row]]
        candidates = candidates[
            ~is_outside[candidates] | (doc_ids[candidates] < doc_ids[row])
        ]
        candidates = candidates[
            (earlier_bands[candidates] != earlier_bands[row]).all(axis=1)
        ]
        estimates = (signatures[candidates] == signatures[row]).mean(axis=1)
        candidates = candidates[estimates >= config.least_estimate]
        if not len(candidates):
            continue
        if shingles is None:
            shingles = WeightedShingles(
                tile["text"].combine_chunks(), config.shingle_words
            )
        for candidate in candidates[
            config.is_reached(shingles.similarity_bounds(row, candidates))
        ]:
            is_unmerged = class_ids[candidate] != class_ids[row]
            if is_unmerged and config.is_reached(shingles.similarity(row, candidate)):
                class_ids[class_ids == class_ids[row]] = class_ids[candidate]
                yield doc_ids[row], doc_ids[candidate]


def _mixed_buckets(members: DataFrame) -> DataFrame:
    """Return multi-class buckets with their ``largest`` class and query and target block counts."""

    def count_blocks(num_bytes: Column) -> Column:
        return ceil(num_bytes / BLOCK_BYTES)

    class_sizes = members.groupBy("bucket", "class_id").agg(
        F.sum("bytes").alias("bytes")
    )
    buckets = class_sizes.groupBy("bucket").agg(
        F.max(struct("bytes", "class_id"))["class_id"].alias("largest"),
        count_blocks(F.sum("bytes") - F.max("bytes")).alias("seeking_blocks"),
        count_blocks(F.sum("bytes")).alias("sought_blocks"),
    )
    return buckets.filter("seeking_blocks > 0")


def _find_remaining_links(
    members: DataFrame,
    candidates: DataFrame,
    pivot_classes: DataFrame,
    config: SimilarityConfig,
    store: Materializer,
) -> DataFrame:
    """Find the links between ``pivot_classes`` that the pivot comparisons missed."""

    def search_tile(tile: pa.Table) -> pa.Table:
        links = np.array(list(_find_links_in_tile(tile, config)), np.int64).reshape(
            -1, 2
        )
        return pa.table({"node": links[:, 0], "other": links[:, 1]})

    classes = candidates.join(
        pivot_classes.toDF("doc_id", "least"), "doc_id", "left"
    ).selectExpr("doc_id", "coalesce(least, doc_id) AS class_id", "bytes")
    members = store(
        members.filter("size > 2").drop("pivot", "size").join(classes, "doc_id")
    )
    mixed_buckets = store(_mixed_buckets(members))
    # Replicate each text as a target for every query (`seeking`) block. Texts outside the largest
    # class are also replicated as queries for every target (`sought`) block.
    tiles_expr = """inline(concat(
        transform(sequence(0, seeking_blocks - 1), block -> named_struct(
            'is_seeker', false, 'seeking', block, 'sought', pmod(xxhash64(doc_id), sought_blocks))),
        transform(if(is_outside, sequence(0, sought_blocks - 1), array()), block -> named_struct(
            'is_seeker', true, 'seeking', pmod(xxhash64(doc_id), seeking_blocks), 'sought', block))
    ))"""
    return (
        members.join(mixed_buckets, "bucket")
        .join(candidates, "doc_id")
        .withColumn("is_outside", expr("class_id <> largest"))
        .selectExpr(
            *"bucket band doc_id class_id is_outside signature text".split(), tiles_expr
        )
        .groupBy("bucket", "seeking", "sought")
        .applyInArrow(search_tile, _LINK_SCHEMA)
    )


def _find_duplicates(docs: DataFrame, config: SimilarityConfig) -> DataFrame:
    """Map each ``doc_id`` to its class's minimum id (``class_id``), omitting the minimum itself."""
    texts = (
        docs.filter(col("doc_id").isNotNull())
        .select(col("doc_id").cast("long"), text_or_empty().alias("text"))
        .withColumn("digest", unhex(sha2("text", 256)))
    )
    with workspace(docs.sparkSession) as store:
        signatures = store(with_signatures(texts, config).drop("text"))
        min_doc_id = F.min("doc_id").alias("doc_id")
        unique_docs = store(signatures.groupBy("digest", "signature").agg(min_doc_id))
        members = store(_assign_lsh_buckets(unique_docs, config, store))
        collision_counts = members.groupBy("doc_id").agg(
            F.sum(col("size") - 1).alias("company")
        )
        colliding_docs = unique_docs.join(collision_counts, "doc_id", "left_semi")
        candidates = store(
            texts.join(colliding_docs, ["doc_id", "digest"])
            .distinct()
            .withColumn("bytes", octet_length("text") + octet_length("signature"))
            .drop("digest")
        )
        pairs = _build_pivot_pairs(members, collision_counts)
        pivot_classes = store(
            find_connected_components(
                _verify_pivot_pairs(pairs, candidates, config), store
            )
        )
        exact_matches = signatures.join(
            unique_docs.selectExpr("digest", "doc_id AS other"), "digest"
        )
        remaining_links = store(
            _find_remaining_links(members, candidates, pivot_classes, config, store)
        )
        links = remaining_links.union(pivot_classes).union(
            exact_matches.select("doc_id", "other")
        )
        return materialize(
            find_connected_components(links, store)
            .filter("node <> least")
            .toDF("doc_id", "class_id")
        )


def with_duplicate_classes(
    docs: DataFrame, config: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Add ``class_id``, the minimum ``doc_id`` in the class, and ``kept``, true for that document.

    Case and whitespace are ignored. A text shorter than one shingle matches only texts with the
    same words, and all texts without words, including nulls, form one class. Rows that share an id
    are treated as one document, linked through any of its texts. Rows with a null id have no class
    and are kept.
    """
    doc_id = col("doc_id")
    joined = with_lookup(docs, _find_duplicates(docs, config), doc_id=doc_id)
    return joined.withColumns(
        {"class_id": coalesce("class_id", doc_id), "kept": col("class_id").isNull()}
    )


def drop_near_duplicates(
    docs: DataFrame, config: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Keep one row per class of :func:`with_duplicate_classes`, plus all rows with a null id.

    Among rows that share an id, one with the lexicographically smallest text is kept.
    """
    has_id = col("doc_id").isNotNull()
    representatives = docs.filter(has_id).join(
        _find_duplicates(docs, config), "doc_id", "left_anti"
    )
    deduplicated = representatives.groupBy("doc_id").agg(
        min_by(struct("*"), text_or_empty()).alias("row")
    )
    return docs.filter(~has_id).unionByName(deduplicated.select("row.*"))
