"""Detect drift between a copied table and its source, and resync the copy before cutover."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Row
from pyspark.sql.functions import col, count_if, lit, when

from tableferry.errors import MigrationError
from tableferry.functions.names import quote_name
from tableferry.operators.comparison import (
    as_stored_partitions,
    compare_partitions,
    in_partitions,
    verify_partitions,
)
from tableferry.sources import tables
from tableferry.sources.partitions import copy_partition_metadata
from tableferry.sources.scratch import checkpoint_reliably, checkpointed_with
from tableferry.sources.table_specs import TableSpec

ADDED = "ADDED"
REMOVED = "REMOVED"
KEPT = "KEPT"
REWRITTEN = "REWRITTEN"


def verify_copy(
    source: DataFrame, target: DataFrame, partition_by: Sequence[str]
) -> DataFrame:
    """Count missing and extra rows per partition. Matching partitions shuffle only checksums."""
    keys = [quote_name(name) for name in partition_by]
    compared = checkpoint_reliably(compare_partitions(source, target, partition_by))
    mismatched = compared.filter("NOT is_equal").select(*keys)
    normalized_dfs = (as_stored_partitions(df, partition_by) for df in (source, target))
    diff_counts = verify_partitions(
        *(in_partitions(df, mismatched) for df in normalized_dfs), partition_by
    )
    zero_counts = dict.fromkeys(("missing_rows", "extra_rows"), lit(0))
    return diff_counts.filter("NOT is_equal").unionByName(
        compared.filter("is_equal").withColumns(zero_counts)
    )


def refresh_copy(source: DataFrame, target_table: str) -> DataFrame:
    """Rewrite only the target partitions that differ and return each partition's ``change``.

    Stale partitions are dropped and then rewritten from the source. If the refresh is interrupted,
    the unfinished partitions still differ, so a rerun picks them up.
    """
    spark = source.sparkSession
    spec = TableSpec.of(spark, target_table)
    partition_by = spec.partition_columns
    # Dropping an external table's partition leaves its files in place, so they would be read again.
    if spec.kind != "MANAGED" or not partition_by:
        raise MigrationError(
            f"{target_table} is not a partitioned managed table; copy it anew"
        )
    keys = [quote_name(name) for name in partition_by]
    change = (
        when(col("is_equal"), KEPT)
        .when(col("target_rows") == 0, ADDED)
        .when(col("source_rows") == 0, REMOVED)
        .otherwise(REWRITTEN)
    )
    needs_drop, needs_write = (
        col("change").isin(REWRITTEN, change_type) for change_type in (REMOVED, ADDED)
    )
    compared = compare_partitions(
        source, tables.read_table(spark, target_table), partition_by
    )
    changes, metrics = checkpointed_with(
        compared.select(*keys, change.alias("change")), wanted=count_if(needs_write)
    )

    stale_partitions = changes.filter(needs_drop).select(
        *(col(key).cast("string") for key in keys)
    )
    copy_partition_metadata(
        spark, target_table, map(Row.asDict, stale_partitions.toLocalIterator())
    )
    if metrics["wanted"]:
        rows = as_stored_partitions(source, partition_by)
        rows = in_partitions(rows, changes.filter(needs_write).select(*keys))
        tables.append(rows.hint("rebalance", *keys), target_table)
    return changes
