"""Capacity planning for table copies: largest tables, size quantiles and size-balanced waves."""

from itertools import accumulate

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    call_function,
    col,
    count,
    desc,
    kll_sketch_agg_bigint,
    kll_sketch_get_quantile_bigint,
    least,
    lit,
    lower,
    pmod,
    row_number,
    split,
    try_divide,
    xxhash64,
)

from tableferry.operators.descriptions import (
    OBJECT_KEYS,
    get_latest_details,
    size_in_bytes,
)
from tableferry.operators.mapping import COPY
from tableferry.sources.scratch import checkpoint_reliably

_BYTE_COUNT_TYPE = "decimal(28,0)"
_NUM_HASH_BUCKETS = 1_024
_QUANTILE_SKETCH_SIZE = 8_192


def sized_copies(moves: DataFrame, lines: DataFrame) -> DataFrame:
    """Return each table to copy with its latest reported ``size_bytes``, or null if unknown."""
    size = size_in_bytes().alias("size_bytes")
    sizes = get_latest_details(lines, ["statistics"]).select(*OBJECT_KEYS, size)
    copies = moves.filter(col("action") == COPY).select(
        "source_database", "source_table"
    )
    return copies.distinct().toDF(*OBJECT_KEYS).join(sizes, list(OBJECT_KEYS), "left")


def get_largest_copies_per_database(copies: DataFrame, top_n: int = 5) -> DataFrame:
    """Return each database's largest copies of known size, with their ``share`` of its total."""
    known_sizes = checkpoint_reliably(copies.filter(col("size_bytes").isNotNull()))
    # Spark pushes the row_number limit down to each task, before the shuffle.
    size_window = Window.partitionBy("db_name").orderBy(
        desc("size_bytes"), "table_name"
    )
    ranked = known_sizes.withColumn("size_rank", row_number().over(size_window))
    totals = known_sizes.groupBy("db_name").agg(
        F.sum(col("size_bytes").cast(_BYTE_COUNT_TYPE)).alias("total")
    )
    share = try_divide("size_bytes", col("total").cast("double"))
    return (
        ranked.filter(col("size_rank") <= top_n)
        .join(totals, "db_name")
        .select(*OBJECT_KEYS, "size_rank", "size_bytes", share.alias("share"))
    )


def assign_waves(copies: DataFrame, num_waves: int = 8) -> DataFrame:
    """Assign each copy to a wave from 1 to ``num_waves``, balancing the waves by size.

    Tables are ordered by name hash and their cumulative size is split into equal byte ranges. Each
    table goes to the wave containing its midpoint, so no wave exceeds its share by more than one
    table. Running totals are computed within a fixed number of hash buckets, so only one total per
    bucket is collected to the driver.
    """
    size = col("size_bytes").cast(_BYTE_COUNT_TYPE)
    bucket = pmod(xxhash64(*OBJECT_KEYS), lit(_NUM_HASH_BUCKETS)).cast("int")
    tables = checkpoint_reliably(
        copies.fillna(0, subset="size_bytes").withColumn("lane", bucket)
    )
    bucket_totals = dict(tables.groupBy("lane").agg(F.sum(size)).collect())
    *offsets, total_bytes = accumulate(
        (int(bucket_totals.get(n, 0)) for n in range(_NUM_HASH_BUCKETS)), initial=0
    )

    if total_bytes:
        bucket_offset = split(lit(",".join(map(str, offsets))), ",")[col("lane")].cast(
            _BYTE_COUNT_TYPE
        )
        end_offset = bucket_offset + F.sum(size).over(
            Window.partitionBy("lane").orderBy(*OBJECT_KEYS)
        )
        scaled_midpoint = (2 * end_offset - size) * num_waves
        wave_index = call_function(
            "div", scaled_midpoint, lit(str(2 * total_bytes)).cast(_BYTE_COUNT_TYPE)
        )
    else:
        wave_index = col("lane") % num_waves
    wave = least(wave_index + 1, lit(num_waves)).cast("int")
    return tables.select(*OBJECT_KEYS, "size_bytes", wave.alias("wave"))


def estimate_size_quantiles(lines: DataFrame) -> DataFrame:
    """Estimate the median, 90th and 99th percentile table size for each type and provider.

    The KLL sketch stores 64-bit values, so each quantile is an observed size. Results are exact for
    up to 8,192 tables, with a rank error within about 0.05% beyond that.
    """
    known_sizes = (
        get_latest_details(lines, ["table_type", "table_provider", "statistics"])
        .withColumns(
            {"size": size_in_bytes(), "table_provider": lower("table_provider")}
        )
        .filter(col("size").isNotNull())
    )
    sketches = known_sizes.groupBy("table_type", "table_provider").agg(
        count("*").alias("sized_objects"),
        kll_sketch_agg_bigint("size", _QUANTILE_SKETCH_SIZE).alias("sketch"),
    )
    quantiles = {
        f"p{percentile}_bytes": kll_sketch_get_quantile_bigint(
            "sketch", lit(percentile / 100)
        )
        for percentile in (50, 90, 99)
    }
    return sketches.withColumns(quantiles).drop("sketch")
