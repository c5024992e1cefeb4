"""Jobs that scan a catalog and maintain its inventory table."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit

from tableferry.functions.names import SOURCE_CATALOG
from tableferry.operators.descriptions import (
    OBJECT_KEYS,
    STORAGE_DETAILS,
    get_listed_objects,
)
from tableferry.operators.inventory import (
    summarize_coverage_by_database,
    merge_scan,
    deduplicate_inventory,
    build_scan_inventory,
    get_scan_states,
)
from tableferry.schemas import DESCRIBE_ROWS, INVENTORY, TEXT, struct_of
from tableferry.sources import tables
from tableferry.sources.catalog_reader import (
    describe_objects,
    describe_in_bulk,
    list_objects,
)
from tableferry.sources.catalogs import Catalogs
from tableferry.sources.scratch import checkpoint_reliably
from tableferry.sources.versions import swap_table_contents

CURRENT_INVENTORY_SCHEMA = struct_of(
    **dict.fromkeys((*OBJECT_KEYS, *STORAGE_DETAILS, "change"), TEXT)
)


def append_inventory(
    inventory: DataFrame,
    inventory_table: str,
    scan_id: str,
    table_format: str = tables.DEFAULT_FORMAT,
) -> DataFrame:
    """Append to the inventory table, creating it in ``table_format`` if needed, and return it.

    Writes are idempotent per ``scan_id``: a new ID appends rows, and a retry adds no duplicates.
    """
    spark = inventory.sparkSession
    tables.create_delivery_table(spark, inventory_table, INVENTORY, table_format)
    tables.append_idempotently(
        inventory.select(*INVENTORY.names), inventory_table, scan_id
    )
    return tables.read_deliveries(spark, inventory_table)


def append_scan(
    listing: DataFrame,
    describe_rows: DataFrame,
    inventory_table: str,
    scan_id: str,
    catalog: str = SOURCE_CATALOG,
) -> DataFrame:
    """Append one row per listed object. Objects that could not be described get an error row."""
    return append_inventory(
        build_scan_inventory(listing, describe_rows, catalog), inventory_table, scan_id
    )


def read_catalog_inventory(
    catalogs: Catalogs, catalog: str = SOURCE_CATALOG, databases: Sequence[str] = ()
) -> DataFrame:
    """Scan a live catalog and return one inventory row per object."""
    listing = list_objects(catalogs, catalog, databases)
    return build_scan_inventory(
        listing, describe_in_bulk(catalogs, listing, catalog), catalog
    )


def scan_catalog(
    catalogs: Catalogs,
    inventory_table: str,
    scan_id: str,
    catalog: str = SOURCE_CATALOG,
    databases: Sequence[str] = (),
    descriptions_table: str | None = None,
    table_format: str = tables.DEFAULT_FORMAT,
) -> DataFrame:
    """Scan a live catalog, append the results to the inventory table and return that table.

    If ``descriptions_table`` is set, the full DESCRIBE output is stored there for column-level
    reports. This requires one call per object instead of one per few hundred objects.
    """
    if descriptions_table:
        listing = list_objects(catalogs, catalog, databases)
        describe_rows = describe_objects(catalogs, get_listed_objects(listing), catalog)
        tables.create_delivery_table(catalogs.spark, descriptions_table, DESCRIBE_ROWS)
        tables.append_idempotently(describe_rows, descriptions_table, scan_id)
        inventory = build_scan_inventory(listing, describe_rows, catalog)
    else:
        inventory = read_catalog_inventory(catalogs, catalog, databases)
    return append_inventory(inventory, inventory_table, scan_id, table_format)


def initialize_current_inventory(inventory: DataFrame, table: str) -> DataFrame:
    """Initialize a table for :func:`upsert_scan` by deduplicating an append-only inventory."""
    return tables.overwrite_table(
        deduplicate_inventory(inventory).withColumn("change", lit("INSERTED")), table
    )


def upsert_scan(listing: DataFrame, describe_rows: DataFrame, table: str) -> DataFrame:
    """Upsert a scan into a table with one row per object. An interruption leaves it unchanged."""
    spark = listing.sparkSession
    tables.create_if_absent(spark, table, CURRENT_INVENTORY_SCHEMA)
    swap_table_contents(
        merge_scan(tables.read_table(spark, table), listing, describe_rows), table
    )
    return spark.table(table)


def audit_scan(
    listing: DataFrame, describe_rows: DataFrame, rescan_table: str
) -> DataFrame:
    """Write the objects that need a rescan and return scan coverage per database."""
    states = checkpoint_reliably(get_scan_states(listing, describe_rows))
    tables.overwrite_table(
        states.filter(col("state") != "complete").select(*OBJECT_KEYS, "state"),
        rescan_table,
    )
    return summarize_coverage_by_database(states)
