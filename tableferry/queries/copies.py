"""Validate copied tables against their sources and refresh stale copies."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count

from tableferry.functions.names import SOURCE_CATALOG
from tableferry.operators import comparison
from tableferry.plans import migration
from tableferry.plans.refresh import refresh_copy, verify_copy
from tableferry.sources.catalogs import Catalogs
from tableferry.sources.datasets import dataset_path, read_datasets
from tableferry.sources.scratch import allocate_scratch_table_name
from tableferry.sources.tables import read_table, overwrite_table

_COMPARISON_DATASETS = ("payload_rows", "payload_copy")
_PARTITION_COLUMNS = ["object_name", "site"]


def copy_verification(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the missing and extra rows in each partition of the copy."""
    verified = verify_copy(
        *read_datasets(spark, data_dir, *_COMPARISON_DATASETS), _PARTITION_COLUMNS
    )
    return verified.fillna("", subset=_PARTITION_COLUMNS)


def copy_differences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the records that differ between source and copy, with their mismatched columns."""
    source, target = read_datasets(spark, data_dir, *_COMPARISON_DATASETS)
    return comparison.differing_records(source, target, ["object_name", "record_id"])


def approx_copy_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each copy's drift to identify which ones need a full comparison."""
    return comparison.estimate_drift(
        *read_datasets(spark, data_dir, *_COMPARISON_DATASETS), ["object_name"]
    )


def copy_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the stale copy to a table, refresh it and summarize each partition's contents."""
    source, stale_copy = read_datasets(spark, data_dir, *_COMPARISON_DATASETS)
    table = allocate_scratch_table_name(spark, "copy")
    overwrite_table(stale_copy, table, _PARTITION_COLUMNS)
    changes = refresh_copy(source, table).fillna("", subset=_PARTITION_COLUMNS)
    partition_stats = (
        read_table(spark, table)
        .fillna("", subset=_PARTITION_COLUMNS)
        .groupBy(*_PARTITION_COLUMNS)
        .agg(
            count("*").alias("row_count"),
            F.sum(col("amount").cast("decimal(28,2)")).alias("amount_sum"),
        )
    )
    return changes.join(partition_stats, _PARTITION_COLUMNS, "left").fillna(
        0, subset="row_count"
    )


def copy_database(
    spark: SparkSession,
    data_dir: str,
    tables: Sequence[str] = ("lineitem", "orders", "documents", "embeddings"),
) -> DataFrame:
    """Register datasets of any schema as one database, copy it and profile the copied columns."""
    catalogs = Catalogs.sandbox(spark)
    source = (SOURCE_CATALOG, "warehouse")
    target = ("main", "warehouse")
    catalogs.create_database(*source)
    for name in tables:
        path = dataset_path(data_dir, name)
        spark.catalog.createTable(catalogs.identifier(*source, name), path, "parquet")

    migration.copy_database(
        catalogs, source, target, allocate_scratch_table_name(spark, "migration_log")
    )
    copies = {name: spark.table(catalogs.identifier(*target, name)) for name in tables}
    return comparison.profile_columns(copies)
