"""Mixing sources to target weights by a threshold on each document's hash, without sorting.

A source is taken whole as often as its target allows, and then once more up to a hash threshold.
The threshold comes from a histogram of words by hash bucket, of which only the bucket that the
target falls in is refined. The hash does not depend on the target, so mixes are nested: whatever a
smaller target takes, a larger one takes too.

A null source is a source like any other. Each row counts, and rows that share an id, or have none,
are taken or left together.
"""

from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_repeat,
    coalesce,
    col,
    explode,
    floor,
    least,
    lit,
    regexp_count,
    shiftright,
    shiftrightunsigned,
    struct,
    try_divide,
    when,
    xxhash64,
)

from tableferry.llm.frames import materialize, with_lookup, workspace

HASH_BITS = 60
BUCKET_BITS = 10

_TARGET_COLUMNS = ("source", "source_size", "target")


def _hash_doc_id(seed: int) -> Column:
    return shiftrightunsigned(xxhash64(lit(seed), "doc_id"), 64 - HASH_BITS)


def compute_document_sizes(docs: DataFrame) -> DataFrame:
    """Each row's ``doc_id``, ``source`` and ``size`` in words, stored. A null text has none."""
    size = regexp_count(coalesce("text", lit("")), lit(r"[^\x20\x09-\x0D]+"))
    return materialize(docs.select("doc_id", "source", size.cast("long").alias("size")))


def compute_source_sizes(sizes: DataFrame) -> DataFrame:
    return sizes.groupBy("source").agg(F.sum("size").alias("source_size"))


def with_targets(sources: DataFrame, share: float, most_repeats: float) -> DataFrame:
    """Add the ``target`` of each row of ``source``, ``source_size`` and ``weight``.

    The sources divide ``share`` times all their words by weight. No target exceeds ``most_repeats``
    times its source's size; the excess goes to the others by weight. A null weight is 0.
    """
    sources = materialize(sources)
    weight = coalesce("weight", lit(0))
    cap = col("source_size") * float(most_repeats)
    # Words per unit of weight. Each pass raises it by the excess of the sources that it caps.
    level = 0.0
    while True:
        is_capped = cap <= weight * level
        left = share * F.sum("source_size") - F.sum(when(is_capped, cap).otherwise(0))
        (raised,) = sources.agg(
            try_divide(left, F.sum(when(~is_capped, weight)))
        ).first()
        if raised is None or raised <= level:
            return sources.withColumn("target", least(cap, weight * level))
        level = raised


def _find_boundary_buckets(
    hashed: DataFrame, sought: DataFrame, shift: int
) -> DataFrame:
    """Within each sought ``prefix``, the longer one at which the words add up to its ``need``."""
    histogram = hashed.groupBy("key", shiftright("hash", shift).alias("bucket")).agg(
        F.sum("size").alias("words"),
        F.min("hash").alias("hash"),
        (F.min("hash") == F.max("hash")).alias("is_single"),
    )
    in_order = Window.partitionBy("key", "target").orderBy("bucket")
    return (
        histogram.withColumn("prefix", shiftright("bucket", BUCKET_BITS))
        .join(sought.select("key", "prefix", "target", "need"), ["key", "prefix"])
        .withColumn(
            "need", col("need") - (F.sum("words").over(in_order) - col("words"))
        )
        .filter("need >= 0 AND need < words")
        .selectExpr(
            "key", "target", "bucket AS prefix", "need", "words", "hash", "is_single"
        )
    )


def compute_hash_thresholds(
    sizes: DataFrame, targets: DataFrame, seed: int = 0
) -> DataFrame:
    """For each ``source``, ``source_size`` and ``target``: whole ``passes`` and a ``threshold``.

    A source may have several targets; one histogram serves them all. The document at a threshold is
    taken if that comes nearer, so a target is missed by at most half a document.
    """
    # Wrapped in an array, a null source equals itself.
    key = array("source").alias("key")
    hashed = sizes.select(key, _hash_doc_id(seed).alias("hash"), "size")
    passes = coalesce(floor(try_divide("target", "source_size")), lit(0))
    goals = targets.select(*_TARGET_COLUMNS, key, passes.alias("passes")).distinct()
    sought = goals.selectExpr(
        "*", "target - passes * source_size AS need", "0L AS prefix"
    )
    sought, settled = sought.filter("need > 0"), []

    with workspace(sizes.sparkSession) as store:
        for shift in range(HASH_BITS - BUCKET_BITS, -1, -BUCKET_BITS):
            found = store(_find_boundary_buckets(hashed, sought, shift))
            settled.append(found.filter("is_single"))
            sought = found.filter("NOT is_single")
            if sought.isEmpty():
                break
            placed = hashed.withColumn("prefix", shiftright("hash", shift))
            hashed = store(placed.join(sought, ["key", "prefix"], "left_semi"))
        thresholds = reduce(DataFrame.union, settled).selectExpr(
            "key", "target", "hash + int(2 * need > words) AS threshold"
        )
        found = goals.join(thresholds, ["key", "target"], "left").fillna(
            {"threshold": 0}
        )
        return materialize(found.select(*_TARGET_COLUMNS, "passes", "threshold"))


def with_copy_counts(
    rows: DataFrame, thresholds: DataFrame, seed: int = 0
) -> DataFrame:
    """Add the columns of ``thresholds`` and how many ``copies`` of each row the mix takes.

    A row comes once for each target of its source. A source without a target gives no copies.
    """
    found = with_lookup(rows, thresholds, source=col("source"))
    copies = col("passes") + (_hash_doc_id(seed) < col("threshold")).cast("int")
    return found.withColumn("copies", coalesce(copies, lit(0)))


def resample_documents(
    docs: DataFrame, thresholds: DataFrame, seed: int = 0
) -> DataFrame:
    """The mix itself: each row, unchanged, as many times as it is taken."""
    rows = docs.select("doc_id", "source", struct("*").alias("row"))
    repeats = explode(array_repeat(lit(0), col("copies").cast("int")))
    return (
        with_copy_counts(rows, thresholds, seed).select("row", repeats).select("row.*")
    )
