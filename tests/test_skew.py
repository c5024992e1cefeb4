"""Tests that skew handling splits hot keys across partitions without changing results."""

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr

from tableferry.operators import skew
from tableferry.operators.columns import get_current_columns
from tableferry.operators.descriptions import DETAILS_MARKER
from tableferry.queries import inventory
from tableferry.queries.sql import load_statement
from tableferry.session import changed_settings
from tests.support import assert_matches_sql, to_multiset, get_executed_plan


@pytest.fixture
def skewed(spark):
    """Return a DataFrame in which key 0 accounts for a third of the rows."""
    value_expr = "if(id % 700 = 0, hash(id), NULL) AS value"
    return spark.range(60_000).selectExpr(
        "if(id % 3 = 0, 0, id DIV 5) AS key", "id", value_expr
    )


def test_detects_hot_key(skewed):
    assert skew.has_hot_key(skewed, ["key"])
    assert not skew.has_hot_key(skewed.filter("key > 0"), ["key"])


def test_running_aggregates_span_hot_key_partitions(spark, skewed):
    def compute_running_aggregates(is_skewed: bool):
        return skew.Timeline(["key"], "id", is_skewed).with_running(
            skewed,
            previous=skew.max_before(col("id")),
            highest=skew.max_before(col("value")),
            lowest=skew.min_after(col("value")),
        )

    with changed_settings(
        spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}
    ):
        assert to_multiset(compute_running_aggregates(True)) == to_multiset(
            compute_running_aggregates(False)
        )


@pytest.mark.parametrize(
    "report", [inventory.inventory_history, inventory.schema_changes]
)
def test_reports_match_sql_with_skew_handling(spark, data_dir, monkeypatch, report):
    monkeypatch.setattr(skew, "HOT_KEY_ROWS", 1)
    with changed_settings(
        spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}
    ):
        assert_matches_sql(
            report(spark, data_dir), data_dir, load_statement(report.__name__)
        )


def test_wide_table_column_positions_are_correct_across_partitions(spark):
    describe_df = spark.range(60_001).selectExpr(
        *(
            "'d' AS db_name",
            "'t' AS table_name",
            "timestamp_seconds(0) AS described_at",
        ),
        "int(2 * id) AS ordinal",
        f"if(id < 60000, string(id), '{DETAILS_MARKER}') AS col_name",
        *("'int' AS data_type", "'' AS col_comment", "'' AS error"),
    )
    with changed_settings(
        spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}
    ):
        position_matches_df = get_current_columns(describe_df).selectExpr(
            "column_position = int(column_name)"
        )
        assert to_multiset(position_matches_df) == {(True,): 60_000}


def test_skew_join_applies_between_aggregations_on_join_key(spark, skewed):
    skew_join_conf = {
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "1.2",
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "1k",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "1k",
    }
    with changed_settings(spark, skew_join_conf):
        counts_df = skewed.groupBy("key").count()
        joined_df = skew.skew_aware_join(
            skewed.withColumn("text", expr("sha(string(id))")), counts_df, "key"
        )
        totals_df = joined_df.groupBy("key").agg(F.sum("count"), F.max("text"))
        assert (0, 20_003**2) in [row[:2] for row in totals_df.collect()]
        assert "skew=true" in get_executed_plan(totals_df)


@pytest.mark.parametrize(
    ("limit", "table_bytes", "is_broadcast"),
    [
        ("1k", 1_024, True),
        ("1KB", 1_025, False),
        ("1000", None, False),
        ("-1", 0, False),
    ],
)
def test_broadcast_requires_known_size_within_threshold(
    spark, skewed, limit, table_bytes, is_broadcast
):
    with changed_settings(spark, {"spark.sql.autoBroadcastJoinThreshold": limit}):
        joined_df = skew.skew_aware_join(
            skewed, skewed.select("id"), "id", "left_semi", table_bytes
        )
        assert ("Broadcast" in get_executed_plan(joined_df)) == is_broadcast
