"""Tests for parsing DESCRIBE output into inventory rows, history and column metadata."""

import pytest

from tableferry.operators import columns, inventory
from tableferry.operators.descriptions import DETAILS_MARKER, PARTITIONS_MARKER
from tableferry.schemas import DESCRIBE_ROWS, OBJECT_LISTING
from tests.support import (
    assert_rows_equal,
    make_describe_rows,
    make_complete_describe_rows,
    create_df,
    timestamp_at_hour,
)

DETAILS_MARKER_ROW = (DETAILS_MARKER, "")


def make_failed_describe_rows(name: str, hour: float, error: str) -> list[tuple]:
    return [(*name.split("."), timestamp_at_hour(hour), 0, None, None, None, error)]


def create_descriptions_df(spark, *calls):
    """Build a DataFrame of DESCRIBE rows, reversed and repeated to simulate late and duplicate data."""
    return create_df(
        spark,
        DESCRIBE_ROWS,
        *[row for call_rows in calls for row in call_rows][::-1] * 2,
    )


def test_pivot_uses_last_value_after_details_marker(spark):
    describe_df = create_descriptions_df(
        spark,
        make_complete_describe_rows(
            "d.view", 1, {"Location": "string"}, Table="view", Type="VIEW"
        ),
        make_describe_rows(
            "d.twice",
            1,
            DETAILS_MARKER_ROW,
            ("Type", "A"),
            ("Type", "B"),
            ("Table", "x"),
            ("Table", None),
        ),
        make_describe_rows("d.cut", 1, ("id", "int"), ("Provider", "string")),
        make_failed_describe_rows("d.failed", 1, "can't read"),
    )
    assert_rows_equal(
        inventory.pivot_calls(describe_df).drop("full_name", "described_at", "db_name"),
        ("view", "VIEW", "", "", ""),
        ("", "B", "", "", ""),
        ("", "", "", "string", ""),
        ("hive_metastore.d.failed", "", "", "", "can\\'t read"),
    )


def test_scan_inventory_has_one_row_per_listed_object(spark):
    listing_rows = [
        ("d", "t", False),
        ("d", "t", False),
        ("d", "new", False),
        ("d", "session", True),
    ]
    describe_df = create_descriptions_df(
        spark,
        make_complete_describe_rows("d.t", 1),
        make_failed_describe_rows("d.t", 2, "gone"),
        make_complete_describe_rows("d.other", 1),
    )
    assert_rows_equal(
        inventory.build_scan_inventory(
            create_df(spark, OBJECT_LISTING, *listing_rows), describe_df
        ),
        ("", "hive_metastore.d.t", "", "", "", "gone"),
        ("", "hive_metastore.d.new", "", "", "", "not described"),
    )


def test_reverted_value_starts_new_validity_period(spark):
    calls = [
        make_complete_describe_rows("d.t", hour, Type=table_type)
        for hour, table_type in enumerate("AABA")
    ]
    describe_df = create_descriptions_df(
        spark,
        *calls,
        make_failed_describe_rows("d.t", 0.5, "busy"),
        make_describe_rows("d.t", 9, ("Type", "C")),
    )
    assert_rows_equal(
        inventory.compute_validity_periods(describe_df).select(
            "table_type", "valid_from", "valid_to", "calls"
        ),
        ("A", timestamp_at_hour(0), timestamp_at_hour(2), 2),
        ("B", timestamp_at_hour(2), timestamp_at_hour(3), 1),
        ("A", timestamp_at_hour(3), None, 1),
    )


@pytest.mark.parametrize("widest_packed", [0, 1_000])
def test_column_positions_are_contiguous(spark, monkeypatch, widest_packed):
    monkeypatch.setattr(columns, "WIDEST_PACKED_TABLE", widest_packed)
    column_rows = [("lost", "int"), ("Type", None), ("day", "date"), ("Day", "date")]
    partition_rows = [
        (PARTITIONS_MARKER, ""),
        ("# col_name", ""),
        ("day", "date"),
        ("", ""),
    ]
    latest_rows = make_describe_rows(
        "d.t", 2, *column_rows, *partition_rows, DETAILS_MARKER_ROW, ("Type", "MANAGED")
    )[1:]
    describe_df = create_descriptions_df(
        spark, make_complete_describe_rows("d.t", 1, {"old": "int"}), latest_rows
    )
    assert_rows_equal(
        columns.get_current_columns(describe_df).select(
            "column_position", "column_name", "is_partition"
        ),
        (0, "Type", False),
        (1, "day", True),
        (2, "Day", False),
    )


def test_detects_schema_changes_between_consecutive_complete_calls(spark):
    describe_df = create_descriptions_df(
        spark,
        make_complete_describe_rows(
            "d.t", 1, {"kept": "INT", "wider": "int", "old": None}
        ),
        make_describe_rows("d.t", 2, ("cut", "int")),
        make_complete_describe_rows(
            "d.t", 3, {"wider": "bigint", "KEPT": "int", "kept": "date"}
        ),
        make_complete_describe_rows("d.t", 4),
    )
    assert_rows_equal(
        columns.detect_column_changes(describe_df).drop("db_name", "table_name"),
        (timestamp_at_hour(3), "wider", "RETYPED", "int", "bigint"),
        (timestamp_at_hour(3), "old", "DROPPED", "", None),
        (timestamp_at_hour(4), "wider", "DROPPED", "bigint", None),
        (timestamp_at_hour(4), "kept", "DROPPED", "int", None),
    )
