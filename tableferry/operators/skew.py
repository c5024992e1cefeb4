"""Joins and running aggregates that stay parallel on skewed keys."""

import re
from collections.abc import Callable, Sequence
from dataclasses import dataclass
from urllib.parse import unquote

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc,
    broadcast,
    col,
    desc,
    greatest,
    least,
    lit,
    spark_partition_id,
    struct,
    xxhash64,
    zeroifnull,
)

from tableferry.sources.folders import Folder
from tableferry.sources.scratch import checkpoint_reliably

# Approximate row count at which a key is split across multiple tasks.
HOT_KEY_ROWS = 10_000

_BYTES_PER_SPLIT = 64 * 1024 * 1024
_SAMPLED_ROWS_PER_HOT_KEY = 100
_SIZE_UNITS = "bkmgtp"


def can_broadcast(spark: SparkSession, size_in_bytes: int) -> bool:
    """Return whether a measured size is within the session's broadcast join threshold."""
    threshold = spark.conf.get("spark.sql.autoBroadcastJoinThreshold").lower()
    number, unit = re.match(rf"\s*(-?\d+)([{_SIZE_UNITS}]?)", threshold).groups()
    return size_in_bytes <= int(number) * 1024 ** _SIZE_UNITS.index(unit)


def skew_aware_join(
    rows: DataFrame,
    table: DataFrame,
    keys: str | Sequence[str],
    how: str = "left",
    table_bytes: int | None = None,
) -> DataFrame:
    """Equi-join ``rows`` to ``table`` on keys that may be skewed.

    The table is broadcast if its measured ``table_bytes`` is within the broadcast threshold.
    Otherwise adaptive query execution (AQE) splits skewed partitions. AQE requires that both sides
    come directly from a shuffle and that nothing downstream relies on the join's partitioning,
    which does not hold next to an aggregation on the same keys. Adding the keys' hash as a join
    key gives the join its own shuffles.

    A table measured to be over the threshold is never broadcast, regardless of what Spark
    estimates from compressed file sizes.
    """
    keys = [keys] if isinstance(keys, str) else list(keys)
    if table_bytes is not None:
        if can_broadcast(rows.sparkSession, table_bytes):
            return rows.join(broadcast(table), keys, how)
        table = table.hint("merge")
    key_hash = xxhash64(*keys)
    left, right = (df.withColumn("_key_hash", key_hash) for df in (rows, table))
    return left.join(right, ["_key_hash", *keys], how).drop("_key_hash")


def ensure_parallelism(rows: DataFrame, *keys: str) -> DataFrame:
    """Repartition across all cores for expensive per-row work, unless the input has enough splits.

    The partition count is explicit so that AQE does not coalesce the small partitions.
    """
    spark = rows.sparkSession
    files = rows.inputFiles()
    num_cores = spark.sparkContext.defaultParallelism
    file_sizes = (Folder(spark, unquote(file)).size_in_bytes() for file in files)
    if len(files) >= num_cores or sum(file_sizes) >= num_cores * _BYTES_PER_SPLIT:
        return rows
    return rows.repartition(num_cores, *keys)


def has_hot_key(rows: DataFrame, keys: Sequence[str]) -> bool:
    """Estimate from a sample whether any key exceeds ``HOT_KEY_ROWS``. For plan selection only."""
    fraction = min(1.0, _SAMPLED_ROWS_PER_HOT_KEY / HOT_KEY_ROWS)
    key_counts = rows.select(*keys).sample(fraction, seed=0).groupBy(*keys).count()
    return not key_counts.filter(col("count") > fraction * HOT_KEY_ROWS).isEmpty()


@dataclass(frozen=True)
class RunningAggregate:
    """A window aggregate over all preceding or all following rows, excluding the current row."""

    value: Column
    aggregate: Callable[[Column], Column]
    combine: Callable[[Column, Column], Column]
    direction: Callable[[str], Column]

    def over(self, value: Column, keys: Sequence[str], order: str) -> Column:
        window = Window.partitionBy(*keys).orderBy(self.direction(order))
        return self.aggregate(value).over(
            window.rowsBetween(Window.unboundedPreceding, -1)
        )


def max_before(value: Column) -> RunningAggregate:
    return RunningAggregate(value, F.max, greatest, asc)


def min_after(value: Column) -> RunningAggregate:
    return RunningAggregate(value, F.min, least, desc)


def count_before() -> RunningAggregate:
    return RunningAggregate(
        lit(1), F.sum, lambda a, b: zeroifnull(a) + zeroifnull(b), asc
    )


@dataclass(frozen=True)
class Timeline:
    """A window partitioned by ``keys`` and ordered by a column that is unique within each key.

    Keys must be non-null. ``is_skewed`` affects the execution plan, never the result.
    """

    keys: Sequence[str]
    order: str
    is_skewed: bool

    def with_running(
        self, rows: DataFrame, **aggregates: RunningAggregate
    ) -> DataFrame:
        """Add running aggregates per key.

        Skewed input is first range-partitioned by key and order. One window then runs within each
        range of a key, and a second runs over the partial aggregates, one row per range.
        """
        if not self.is_skewed:
            return _with_running_aggregates(rows, self.keys, self.order, aggregates)

        range_keys = [*self.keys, "_range"]
        partitioned = rows.repartitionByRange(*self.keys, self.order)
        partitioned = checkpoint_reliably(
            partitioned.withColumn("_range", spark_partition_id())
        )
        partials = partitioned.groupBy(*range_keys).agg(
            *(
                spec.aggregate(spec.value).alias(name)
                for name, spec in aggregates.items()
            )
        )
        prefix_aggs = (
            spec.over(col(name), self.keys, "_range").alias(name)
            for name, spec in aggregates.items()
        )
        combined_aggs = {
            name: spec.combine(col(name), col("_carried")[name])
            for name, spec in aggregates.items()
        }
        return (
            _with_running_aggregates(partitioned, range_keys, self.order, aggregates)
            .join(
                partials.select(*range_keys, struct(*prefix_aggs).alias("_carried")),
                range_keys,
            )
            .withColumns(combined_aggs)
            .drop("_range", "_carried")
        )


def _with_running_aggregates(
    rows: DataFrame,
    keys: Sequence[str],
    order: str,
    aggregates: dict[str, RunningAggregate],
) -> DataFrame:
    running_columns = {
        name: spec.over(spec.value, keys, order) for name, spec in aggregates.items()
    }
    return rows.withColumns(running_columns)
