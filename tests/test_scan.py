"""Tests for scanning a live catalog and maintaining its inventory."""

import pytest

from tableferry.operators.columns import get_current_columns
from tableferry.plans import scan
from tableferry.schemas import DESCRIBE_ROWS, INVENTORY, OBJECT_LISTING
from tableferry.sources import catalog_reader, statements, tables
from tableferry.sources.tables import read_deliveries
from tests.support import (
    assert_rows_equal,
    to_multiset,
    make_complete_describe_rows,
    create_df,
)


@pytest.fixture
def source(spark, catalogs, tmp_path):
    """Set up a catalog with a table comment and view SQL that resemble DESCRIBE metadata keys."""
    catalogs.create_database("hive_metastore", "d")
    catalogs.create_database("hive_metastore", "empty")
    database = catalogs.identifier("hive_metastore", "d")
    spark.sql(
        f"CREATE TABLE {database}.plain (Location STRING) USING orc LOCATION '{tmp_path}'"
    )
    spark.sql(
        f"CREATE TABLE {database}.noted (id INT) USING csv COMMENT 'x\nType: VIEW\nProvider: none'"
    )
    spark.sql(f"CREATE VIEW {database}.v AS SELECT '\nLocation: elsewhere' AS Provider")
    spark.range(1).createTempView("plain")
    yield catalogs
    spark.catalog.dropTempView("plain")


def test_bulk_and_per_object_scans_produce_same_inventory(
    spark, source, table, tmp_path
):
    bulk_df = scan.scan_catalog(source, table, "first")
    assert_rows_equal(
        bulk_df.drop("table_location"),
        ("d", "plain", "EXTERNAL", "orc", ""),
        ("d", "noted", "MANAGED", "csv", ""),
        ("d", "v", "VIEW", "", ""),
    )
    assert {"", f"file:{tmp_path}"} < {row.table_location for row in bulk_df.collect()}

    per_object_df = scan.scan_catalog(
        source, f"{table}_2", "first", descriptions_table=f"{table}_lines"
    )
    assert to_multiset(per_object_df) == to_multiset(bulk_df)
    columns_df = get_current_columns(read_deliveries(spark, f"{table}_lines"))
    assert_rows_equal(
        columns_df.select("column_name"), ("Location",), ("id",), ("Provider",)
    )


def test_large_scan_results_spill_to_storage(source, table, monkeypatch):
    monkeypatch.setattr(statements, "ROWS_PER_WRITE", 2)
    monkeypatch.setattr(catalog_reader, "OBJECTS_PER_SUMMARY", 2)
    inventory_df = scan.scan_catalog(source, table, "first")
    assert_rows_equal(inventory_df.select("table_name"), ("plain",), ("noted",), ("v",))


def test_missing_object_produces_error_row(spark, source, table):
    listing_df = create_df(
        spark, OBJECT_LISTING, ("d", "plain", False), ("gone", "t", False)
    )
    describe_df = catalog_reader.describe_in_bulk(source, listing_df)
    inventory_df = scan.append_scan(listing_df, describe_df, table, "first")
    assert_rows_equal(
        inventory_df.selectExpr("table_name", "error LIKE '%NOT_FOUND%'"),
        ("plain", False),
        ("hive_metastore.gone.t", True),
    )


def test_append_inventory_is_idempotent_per_scan_id(spark, table):
    inventory_df = create_df(spark, INVENTORY, ("d", "t", "VIEW", "", "", ""))
    counts = [
        scan.append_inventory(inventory_df, table, scan_id).count()
        for scan_id in ("a/1", "a/1", "it's")
    ]
    assert counts == [1, 1, 2]


def test_restarted_scan_appends_each_row_once_to_plain_table(spark, table, monkeypatch):
    old_row = ("d", "t", "VIEW", "", "", None)
    new_row = ("d", "u", "VIEW", "", "", "")
    create_df(spark, INVENTORY, old_row, old_row).write.format("orc").saveAsTable(table)
    inventory_df = create_df(spark, INVENTORY, old_row, new_row)
    original_append = tables.append

    def fail_after_partial_append(missing_df, name: str) -> None:
        original_append(missing_df.filter("table_name = 't'"), name)
        raise InterruptedError

    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(tables, "append", fail_after_partial_append)
        scan.append_inventory(inventory_df, table, "first")
    for _ in range(2):
        assert_rows_equal(
            scan.append_inventory(inventory_df, table, "first"),
            old_row,
            old_row,
            old_row,
            new_row,
        )
    assert scan.append_inventory(inventory_df, table, "second").count() == 6
    assert spark.table(table).columns == INVENTORY.names


def test_repeated_upsert_leaves_inventory_values_unchanged(spark, table):
    initial_rows = [
        ("d", name, "VIEW", "", "", "")
        for name in ("same", "changed", "stale", "dropped")
    ]
    scan.initialize_current_inventory(create_df(spark, INVENTORY, *initial_rows), table)
    table_types = {"same": "VIEW", "changed": "MANAGED", "new": "VIEW"}
    listing_df = create_df(
        spark, OBJECT_LISTING, *(("d", name, False) for name in (*table_types, "stale"))
    )
    describe_results = (
        make_complete_describe_rows(f"d.{name}", 1, Type=table_type)
        for name, table_type in table_types.items()
    )
    describe_df = create_df(
        spark, DESCRIBE_ROWS, *(row for result in describe_results for row in result)
    )

    def run_upsert() -> dict:
        merged_rows = scan.upsert_scan(listing_df, describe_df, table).collect()
        return {row.table_name: (row.table_type, row.change) for row in merged_rows}

    expected_common = {
        "same": ("VIEW", "UNCHANGED"),
        "stale": ("VIEW", "STALE"),
        "dropped": ("VIEW", "DROPPED"),
    }
    assert run_upsert() == {
        **expected_common,
        "changed": ("MANAGED", "UPDATED"),
        "new": ("VIEW", "INSERTED"),
    }
    assert run_upsert() == {
        **expected_common,
        "changed": ("MANAGED", "UNCHANGED"),
        "new": ("VIEW", "UNCHANGED"),
    }
