"""Source catalog inventory reports, built from a scan's object listing and DESCRIBE output."""

from pyspark.sql import DataFrame, SparkSession

from tableferry.operators import capacity, columns, inventory
from tableferry.plans import scan
from tableferry.sources.datasets import read_dataset, read_datasets
from tableferry.sources.scratch import allocate_scratch_table_name

_SCAN_DATASETS = ("object_listing", "describe_rows")


def metadata_pivot(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pivot the key-value rows of each DESCRIBE result into one inventory row."""
    return inventory.pivot_calls(read_dataset(spark, data_dir, "describe_rows"))


def inventory_sink(
    spark: SparkSession, data_dir: str, inventory_table: str | None = None
) -> DataFrame:
    """Idempotently load previous scans into the inventory table and return that table."""
    table = inventory_table or allocate_scratch_table_name(spark, "inventory")
    return scan.append_inventory(
        read_dataset(spark, data_dir, "scan_inventory"), table, "earlier"
    )


def inventory_scan_job(
    spark: SparkSession,
    data_dir: str,
    inventory_table: str | None = None,
    scan_id: str = "current",
) -> DataFrame:
    """Append one row per listed object to the inventory of previous scans and return all rows.

    Rerunning with the same ``scan_id``, e.g. after an interruption, adds no duplicates.
    """
    table = inventory_table or allocate_scratch_table_name(spark, "inventory")
    inventory_sink(spark, data_dir, table)
    return scan.append_scan(
        *read_datasets(spark, data_dir, *_SCAN_DATASETS), table, scan_id
    )


def inventory_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert the scan into an inventory with one row per object, recording each change type."""
    table = allocate_scratch_table_name(spark, "current_inventory")
    scan.initialize_current_inventory(
        read_dataset(spark, data_dir, "scan_inventory"), table
    )
    return scan.upsert_scan(*read_datasets(spark, data_dir, *_SCAN_DATASETS), table)


def inventory_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the validity periods of each object's type, provider and location."""
    return inventory.compute_validity_periods(
        read_dataset(spark, data_dir, "describe_rows")
    )


def inventory_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate object counts and bytes by type, provider and storage kind, with all subtotals."""
    return inventory.profile_inventory(read_dataset(spark, data_dir, "describe_rows"))


def scan_coverage(
    spark: SparkSession, data_dir: str, rescan_table: str | None = None
) -> DataFrame:
    """Report scan coverage per database and write the objects that need a rescan."""
    table = rescan_table or allocate_scratch_table_name(spark, "rescan")
    return scan.audit_scan(*read_datasets(spark, data_dir, *_SCAN_DATASETS), table)


def column_inventory(spark: SparkSession, data_dir: str) -> DataFrame:
    """List each object's current columns and partition columns, which its target must preserve."""
    return columns.get_current_columns(read_dataset(spark, data_dir, "describe_rows"))


def schema_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find columns added, dropped or retyped between DESCRIBE calls, which make a target stale."""
    return columns.detect_column_changes(read_dataset(spark, data_dir, "describe_rows"))


def approx_type_usage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the usage of each data type family to show which ones must be supported."""
    return columns.estimate_type_usage(read_dataset(spark, data_dir, "describe_rows"))


def approx_size_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate table size quantiles per type and provider for copy capacity planning."""
    return capacity.estimate_size_quantiles(
        read_dataset(spark, data_dir, "describe_rows")
    )
