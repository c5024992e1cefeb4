"""Tests for validating a mapping and routing its rows to migration actions."""

import pytest

from tableferry.errors import CircularViewDependencyError, InvalidMappingError
from tableferry.operators import lineage, mapping, storage
from tableferry.plans.planning import store_mapping
from tableferry.schemas import MAPPING, STORAGE_ROOTS
from tests.support import assert_rows_equal, create_df, move

EXPECTED_ACTIONS = {
    ("EXTERNAL", "parquet", "file:/x"): ("REGISTER", 1),
    ("EXTERNAL", None, None): ("REGISTER", 1),
    ("EXTERNAL", "hive", "file:/x"): ("RECREATE", 1),
    ("EXTERNAL", "HIVE", "file:/x"): ("REGISTER", 1),
    ("MANAGED", "delta", "dbfs:/mnt_old/x"): ("REGISTER", 1),
    (None, "hive", "abfss://x"): ("RECREATE", 1),
    ("MANAGED", "DELTA", ""): ("COPY", 2),
    ("MANAGED", "delta", "ABFSS://x"): ("COPY", 2),
    ("MANAGED", "parquet", "file:/w"): ("UNSUPPORTED", 2),
    ("MANAGED", None, "file:/w"): ("UNSUPPORTED", 2),
    ("MANAGED", "delta", None): ("UNROUTED", 0),
    ("external", "parquet", "file:/x"): ("UNROUTED", 0),
    ("VIEW", "", "abfss://x"): ("CREATE_VIEW", 3),
}


def get_planned_actions(spark, rows, policy=mapping.Policy()) -> dict:
    plan_df = mapping.with_plan(
        create_df(spark, MAPPING, *(move("d.t", None, *r) for r in rows)), policy
    )
    return {row[6:9]: (row.action, row.phase) for row in plan_df.collect()}


def test_assigns_one_action_per_row(spark):
    assert get_planned_actions(spark, EXPECTED_ACTIONS) == EXPECTED_ACTIONS


def test_custom_routing_policy_overrides_default_actions(spark):
    expected = {
        ("MANAGED", "delta", "s3://x"): ("REGISTER", 1),
        ("MANAGED", "Orc", "dbfs:/mnt/x"): ("COPY", 2),
        ("MANAGED", "csv", "file:/w"): ("CONVERT", 2),
    }
    assert (
        get_planned_actions(spark, expected, mapping.Policy(("s3://",), ("orc",), True))
        == expected
    )


def test_reports_first_matching_rejection_reason(spark):
    expected = [
        ("legacy", "d", "a", " Hive_Metastore ", "d", None, "RESERVED_TARGET"),
        (None, "d", "b", "hive_metastore", "d", "b", "RESERVED_TARGET"),
        ("Main", "d", "c", "main ", "d", "free", "SAME_CATALOG"),
        (None, "d", "e", None, "d", "e", "MISSING_NAME"),
        ("old", "d", " ", "main", "d", "free", "MISSING_NAME"),
        ("old", "d", "f", "main", "d", "shared", "DUPLICATE_TARGET"),
        ("old", "d", "g", "MAIN", " d", "Shared", "DUPLICATE_TARGET"),
        ("old", "d", "h", "main", "d", "free", None),
        ("OLD", "d ", "H", "main", "d", "free", None),
        ("old", "d", "h", "main", "d", "second", None),
    ]
    validated_df = mapping.with_rejection_reason(
        create_df(spark, MAPPING, *(row[:6] for row in expected))
    )
    assert_rows_equal(
        validated_df.drop("table_type", "table_provider", "table_location"), *expected
    )


def test_target_validation_raises_only_for_forbidden_catalog(spark):
    mapping.require_allowed_targets(
        create_df(spark, MAPPING, move("d.t"), move("d.u", "main.d. "))
    )
    with pytest.raises(
        InvalidMappingError, match="RESERVED_TARGET: hive_metastore.d.t"
    ):
        mapping.require_allowed_targets(
            create_df(spark, MAPPING, move("d.t", "HIVE_METASTORE.d.u"))
        )


def test_store_mapping_rejects_query_missing_required_column(spark, table):
    mapping_df = create_df(spark, MAPPING, move("d.t"))
    with pytest.raises(InvalidMappingError, match="table_provider"):
        store_mapping(
            spark,
            "SELECT * EXCEPT (table_provider) FROM {rows}",
            table,
            rows=mapping_df,
        )
    assert not spark.catalog.tableExists(table)


def test_circular_dependency_error_names_view_in_cycle(spark):
    edges = [("d.a", "d.x"), ("d.x", "d.y"), ("d.y", "d.x")]
    dependencies_df = create_df(spark, "view_name string, dependency string", *edges)
    with pytest.raises(CircularViewDependencyError, match="d.x"):
        lineage.require_topological_order(
            dependencies_df.select("view_name"), dependencies_df
        )


def create_mapping_df(spark, *locations):
    rows = (move(f"d.t{n}", location=location) for n, location in enumerate(locations))
    return create_df(spark, MAPPING, *rows)


def test_locations_overlap_only_at_path_segment_boundaries(spark):
    mapping_df = create_mapping_df(
        spark, "x/t", "x/t//", "x/t2", "x/t/a/b", "x/t/a/b/c", "/", "", None
    )
    assert_rows_equal(
        storage.find_overlaps(mapping_df),
        ("x/t", 2, 2, None),
        ("x/t/a/b", 1, 1, "x/t"),
        ("x/t/a/b/c", 1, 0, "x/t/a/b"),
    )


def test_coverage_uses_longest_matching_mount_and_root(spark):
    roots_df = create_df(
        spark,
        STORAGE_ROOTS,
        ("dbfs:/mnt/a", "MOUNT", "s://one/"),
        ("dbfs:/mnt/a/deep/", "MOUNT", "s://two"),
        ("dbfs:/mnt/broken", "MOUNT", None),
        ("s://one/", "REGISTERED"),
        ("s://one", "REGISTERED"),
    )
    mapping_df = create_mapping_df(
        spark, "dbfs:/mnt/a/", "dbfs:/mnt/a/deep/t", "dbfs:/mnt/broken/t", "s://oneself"
    )
    assert_rows_equal(
        storage.check_coverage(mapping_df, roots_df).select(
            "resolved_url", "registered_root", "finding"
        ),
        ("s://one", "s://one", "COVERED"),
        ("s://two/t", None, "UNREGISTERED"),
        ("dbfs:/mnt/broken/t", None, "UNKNOWN_MOUNT"),
        ("s://oneself", None, "UNREGISTERED"),
    )
