"""Tests for the tables that planning jobs write for manual review and subsequent runs."""

import pytest

from tableferry.errors import InvalidMappingError
from tableferry.plans.planning import plan_from_scan, write_script
from tableferry.plans.scan import audit_scan
from tableferry.schemas import (
    DESCRIBE_ROWS,
    MAPPING,
    OBJECT_LISTING,
    TABLE_DEFS,
    VIEW_DEFS,
)
from tableferry.sources.scratch import create_scratch_database
from tableferry.sources.table_specs import TableSpec
from tests.support import (
    assert_rows_equal,
    make_describe_rows,
    make_complete_describe_rows,
    create_df,
    move,
)


@pytest.fixture
def scan(spark):
    listing_df = create_df(
        spark, OBJECT_LISTING, *(("d", name, False) for name in ("t", "cut", "new"))
    )
    describe_rows = [
        *make_complete_describe_rows("d.t", 1, Type="EXTERNAL"),
        *make_describe_rows("d.cut", 1, ("id", "int")),
    ]
    return listing_df, create_df(spark, DESCRIBE_ROWS, *describe_rows)


def test_audit_lists_incomplete_objects_for_rescan(spark, scan, table):
    assert_rows_equal(audit_scan(*scan, table), ("d", 3, 1, 0, 1, 1, 0))
    assert_rows_equal(
        spark.table(table), ("d", "cut", "cut_short"), ("d", "new", "undescribed")
    )


def test_plan_is_written_only_for_allowed_catalog(spark, scan):
    database = create_scratch_database(spark, "plan")
    with pytest.raises(InvalidMappingError):
        plan_from_scan(*scan, "Hive_Metastore", database)
    assert not spark.catalog.tableExists(f"{database}.plan")

    plan_from_scan(*scan, "main", database)
    assert spark.table(f"{database}.mapping").schema == MAPPING
    assert_rows_equal(
        spark.table(f"{database}.plan").select("target_name", "action"),
        ("main.d.t", "REGISTER"),
        ("main.d.cut", "UNKNOWN"),
        ("main.d.new", "UNKNOWN"),
    )


def test_write_script_reports_blockers_without_failing(spark, table):
    dependencies = {"top": "low", "low": "serde", "ping": "pong", "pong": "ping"}
    view_defs = (
        (f"d.{name}", f"CREATE VIEW d.{name} AS FROM d.{dependencies[name]}")
        for name in dependencies
    )
    mapping_df = create_df(
        spark,
        MAPPING,
        *(move(f"d.{name}", kind="VIEW") for name in dependencies),
        *(
            move(f"d.{name}", provider="hive")
            for name in ("serde", "undefined", "gone")
        ),
        move("d.forbidden", "hive_metastore.d.x"),
    )
    listing_rows = (
        ("d", name, False) for name in (*dependencies, "serde", "undefined")
    )
    script_df = write_script(
        mapping_df,
        create_df(spark, OBJECT_LISTING, *listing_rows),
        create_df(
            spark,
            TABLE_DEFS,
            ("hive_metastore.d.serde", "CREATE TABLE d.serde (id INT)"),
        ),
        create_df(spark, VIEW_DEFS, *view_defs),
        table,
        f"{table}_aside",
    )
    assert_rows_equal(
        script_df.select("phase", "level", "state", "command"),
        (1, 0, "READY", "CREATE TABLE main.d.serde (id INT)"),
        (1, 0, "NO_DEFINITION", None),
        (1, 0, "SOURCE_MISSING", None),
        (3, 0, "READY", "CREATE OR REPLACE VIEW main.d.low AS FROM main.d.serde"),
        (3, 1, "READY", "CREATE OR REPLACE VIEW main.d.top AS FROM main.d.low"),
        *[(3, None, "CYCLE", None)] * 2,
    )
    assert TableSpec.of(spark, table).partition_columns == ("phase", "level")
    assert_rows_equal(
        spark.table(f"{table}_aside").select("reason"), ("RESERVED_TARGET",)
    )
