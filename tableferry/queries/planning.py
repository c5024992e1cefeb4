"""Planning reports: the migration actions and blockers for a given mapping."""

from pyspark.sql import DataFrame, SparkSession

from tableferry.operators import (
    assessment,
    capacity,
    definitions,
    inventory,
    mapping,
    storage,
)
from tableferry.plans import planning
from tableferry.plans.migration import CatalogSnapshot, migrate
from tableferry.queries.audit import DEFAULT_OWNER, log_from_history
from tableferry.sources.datasets import read_dataset, read_datasets
from tableferry.sources.scratch import (
    create_scratch_database,
    allocate_scratch_table_name,
)

# Map every object successfully described by a previous scan to the same name in catalog ``main``.
DEFAULT_MAPPING_QUERY = """
    SELECT DISTINCT
        'hive_metastore' AS source_catalog, db_name AS source_database, table_name AS source_table,
        'main' AS target_catalog, db_name AS target_database, table_name AS target_table,
        table_type, table_provider, table_location
    FROM {inventory}
    WHERE error = '' AND db_name <> '' AND table_name <> ''
"""


def _read_mapping(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_dataset(spark, data_dir, "table_mapping")


def _read_copy_sizes(spark: SparkSession, data_dir: str) -> DataFrame:
    moves = mapping.get_valid_moves(_read_mapping(spark, data_dir))
    return capacity.sized_copies(moves, read_dataset(spark, data_dir, "describe_rows"))


def inventory_mapping(
    spark: SparkSession,
    data_dir: str,
    query: str = DEFAULT_MAPPING_QUERY,
    mapping_table: str | None = None,
) -> DataFrame:
    """Write the mapping produced by ``query``, where ``{inventory}`` is the scan inventory."""
    table = mapping_table or allocate_scratch_table_name(spark, "mapping")
    scan_inventory = read_dataset(spark, data_dir, "scan_inventory")
    return planning.store_mapping(spark, query, table, inventory=scan_inventory)


def invalid_targets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return mapping rows with a disallowed catalog, a missing name or a conflicting target."""
    invalid = mapping.get_invalid_rows(_read_mapping(spark, data_dir))
    return invalid.drop("table_type", "table_provider", "table_location")


def route_external(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the mapping rows for tables whose data files stay in place."""
    return mapping.filter_external_tables(_read_mapping(spark, data_dir))


def route_managed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the managed tables whose data must be copied out of the source catalog's storage."""
    return mapping.filter_managed_tables(_read_mapping(spark, data_dir))


def route_views(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the source names of the in-scope views."""
    return mapping.select_source_views(_read_mapping(spark, data_dir))


def migration_plan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the qualified names, action and execution phase for each mapping row."""
    plan = mapping.with_plan(_read_mapping(spark, data_dir))
    return plan.select("source_name", "target_name", "action", "phase")


def scan_to_plan(
    spark: SparkSession,
    data_dir: str,
    target_catalog: str = "main",
    database: str | None = None,
) -> DataFrame:
    """Build and persist a plan from a raw scan, and return action counts per database."""
    listing, describe_rows = read_datasets(
        spark, data_dir, "object_listing", "describe_rows"
    )
    database = database or create_scratch_database(spark, "plan")
    return planning.plan_from_scan(listing, describe_rows, target_catalog, database)


def mapping_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find objects that are unmapped, no longer exist or have incorrect metadata in the mapping."""
    inputs = read_datasets(
        spark, data_dir, "table_mapping", "object_listing", "describe_rows"
    )
    return inventory.compare_with_mapping(*inputs)


def dry_run_assessment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check whether each in-place table can be registered, without writing anything."""
    moves = mapping.get_valid_moves(_read_mapping(spark, data_dir))
    listing, targets = read_datasets(
        spark, data_dir, "object_listing", "target_objects"
    )
    return assessment.assess_in_place(moves, listing, targets)


def migration_dry_run(
    spark: SparkSession, data_dir: str, owner: str = DEFAULT_OWNER
) -> DataFrame:
    """Dry-run the migration against the stored snapshots and return the logged batch."""
    batch = migrate(
        _read_mapping(spark, data_dir),
        dry_run=True,
        owner=owner,
        log_table=log_from_history(spark, data_dir).table,
        quarantine_table=allocate_scratch_table_name(spark, "quarantine"),
        snapshot=CatalogSnapshot(
            *read_datasets(spark, data_dir, "object_listing", "target_objects")
        ),
    )
    return batch.drop("command", "execution_time")


def migration_script(
    spark: SparkSession, data_dir: str, database: str | None = None
) -> DataFrame:
    """Write the ordered, validated work list for a real run, with each step's SQL statement."""
    dataset_names = ("table_mapping", "object_listing", "table_defs", "view_defs")
    database = database or create_scratch_database(spark, "script")
    return planning.write_script(
        *read_datasets(spark, data_dir, *dataset_names),
        f"{database}.script",
        f"{database}.quarantine",
    )


def table_ddl_retarget(spark: SparkSession, data_dir: str) -> DataFrame:
    """Generate the DDL that recreates each SerDe table under its target name."""
    plan = mapping.with_plan(_read_mapping(spark, data_dir))
    return definitions.retarget_tables(
        plan, read_dataset(spark, data_dir, "table_defs")
    )


def table_ddl_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the format, partitioning, bucketing and location each target table must inherit."""
    return definitions.profile_tables(read_dataset(spark, data_dir, "table_defs"))


def location_overlaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find shared or nested external table locations to resolve before registration."""
    return storage.find_overlaps(route_external(spark, data_dir))


def location_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check whether each external location is under a storage root the target catalogs may use."""
    roots = read_dataset(spark, data_dir, "storage_roots")
    return storage.check_coverage(route_external(spark, data_dir), roots)


def largest_copies(spark: SparkSession, data_dir: str, top: int = 5) -> DataFrame:
    """Return the largest tables to copy in each database and their share of its copy volume."""
    return capacity.get_largest_copies_per_database(
        _read_copy_sizes(spark, data_dir), top
    )


def copy_waves(spark: SparkSession, data_dir: str, waves: int = 8) -> DataFrame:
    """Split the tables to copy into migration waves of roughly equal data volume."""
    return capacity.assign_waves(_read_copy_sizes(spark, data_dir), waves)
