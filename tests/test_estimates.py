"""Tests that approximate and heuristic reports stay within their error bounds of exact results."""

import math
from collections import Counter

import pandas as pd
import pytest
from pyspark.sql.functions import col

from tableferry.operators.audit import sample_migrated
from tableferry.operators.capacity import assign_waves
from tableferry.operators.lineage import estimate_impact
from tableferry.queries import audit, copies, inventory, planning, views
from tableferry.queries.sql import load_statement
from tableferry.schemas import MIGRATION_LOG
from tests.support import to_multiset, create_df, make_log_row, run_sql


def join_with_exact(
    estimates_df, data_dir: str, exact_query_name: str, join_key: str
) -> pd.DataFrame:
    estimates_pdf = estimates_df.toArrow().to_pandas()
    exact_pdf = run_sql(data_dir, load_statement(exact_query_name)).to_pandas()
    assert sorted(estimates_pdf[join_key]) == sorted(exact_pdf[join_key])
    return estimates_pdf.merge(exact_pdf, on=join_key, suffixes=("", "_exact"))


def assert_close(joined_pdf: pd.DataFrame, column: str, rel_tol: float) -> None:
    exact = joined_pdf[f"{column}_exact"]
    assert ((joined_pdf[column] - exact).abs() <= rel_tol * exact).all()


def test_approx_type_usage_is_within_tolerance(spark, data_dir):
    usage_df = inventory.approx_type_usage(spark, data_dir)
    joined_pdf = join_with_exact(usage_df, data_dir, "exact_type_usage", "type_family")
    for column in ("objects", "database_count", "name_count"):
        assert_close(joined_pdf, column, 0.06)


def test_approx_table_impact_is_within_tolerance(spark, data_dir):
    impact_df = views.approx_table_impact(spark, data_dir)
    joined_pdf = join_with_exact(impact_df, data_dir, "table_impact", "object_name")
    assert_close(joined_pdf, "direct_views", 0)
    assert_close(joined_pdf, "all_views", 0.05)


def test_impact_is_within_tolerance_beyond_sketch_exact_range(spark):
    dependents_df = spark.range(20_000).selectExpr(
        "'d.v' || id AS view_name", "'d.hub' AS dependency"
    )
    edges_df = dependents_df.union(
        create_df(spark, dependents_df.schema, ("d.hub", "d.t"))
    )
    impact_by_object = {
        row.object_name: row for row in estimate_impact(edges_df).collect()
    }
    assert impact_by_object["d.t"].direct_views == 1
    assert impact_by_object["d.t"].all_views == pytest.approx(20_001, rel=0.05)


def test_approx_copy_check_is_within_tolerance(spark, data_dir):
    drift_df = copies.approx_copy_check(spark, data_dir)
    joined_pdf = join_with_exact(drift_df, data_dir, "exact_copy_check", "object_name")
    for side in ("source", "target"):
        assert_close(joined_pdf, f"{side}_rows", 0)
        assert_close(joined_pdf, f"{side}_distinct", 0.03)
    assert ((joined_pdf.similarity - joined_pdf.similarity_exact).abs() <= 0.02).all()


def test_approx_size_quantiles_are_observed_values_within_rank_error(spark, data_dir):
    calls = run_sql(
        data_dir,
        f"FROM ({load_statement('current_calls')}) WHERE size_bytes IS NOT NULL",
    )
    sizes_pdf = calls.to_pandas()
    groups = sizes_pdf.groupby(
        ["table_type", sizes_pdf.table_provider.str.lower()]
    ).size_bytes
    rows = inventory.approx_size_quantiles(spark, data_dir).collect()
    assert len(rows) == len(groups)
    for row in rows:
        sizes = sorted(groups.get_group((row.table_type, row.table_provider)))
        assert row.sized_objects == len(sizes)
        for percentile in (50, 90, 99):
            min_rank = max(math.floor((percentile - 0.5) / 100 * len(sizes)), 1)
            max_rank = math.ceil((percentile + 0.5) / 100 * len(sizes))
            assert row[f"p{percentile}_bytes"] in sizes[min_rank - 1 : max_rank]


def assert_balanced(waves_df) -> None:
    rows = waves_df.collect()
    bytes_by_wave = Counter()
    for row in rows:
        bytes_by_wave[row.wave] += row.size_bytes
    assert set(bytes_by_wave) <= set(range(1, 9))
    assert 8 * max(bytes_by_wave.values()) <= bytes_by_wave.total() + 8 * max(
        row.size_bytes for row in rows
    )


def test_waves_include_every_copy_and_are_balanced(spark, data_dir):
    waves_df = planning.copy_waves(spark, data_dir)
    sql = f"SELECT db_name, table_name, coalesce(size_bytes, 0) FROM ({load_statement('sized_copies')})"
    assert to_multiset(waves_df.drop("wave")) == to_multiset(run_sql(data_dir, sql))
    assert_balanced(waves_df)


@pytest.mark.parametrize(
    "sizes", [[None] * 40, [10**18 - 1] * 40, [10**15, 0, None, *range(50)]]
)
def test_wave_assignment_is_order_independent_for_edge_case_sizes(spark, sizes):
    rows = [("d", f"t{index}", size) for index, size in enumerate(sizes)]
    schema = "db_name string, table_name string, size_bytes bigint"
    waves_df = assign_waves(create_df(spark, schema, *rows))
    assert_balanced(waves_df)
    assert to_multiset(waves_df) == to_multiset(
        assign_waves(create_df(spark, schema, *reversed(rows)).repartition(3))
    )


def test_stratified_sample_takes_up_to_ten_rows_per_group(spark, data_dir):
    sql = f"""
        SELECT target_table, split_part(target_table, '.', 1) AS catalog,
            max(coalesce(table_type, '')) AS kind, count(*) OVER (PARTITION BY catalog, kind)
        FROM ({load_statement("real_successes")}) GROUP BY target_table
    """
    population = to_multiset(run_sql(data_dir, sql))
    sample = to_multiset(audit.spot_check_sample(spark, data_dir))
    assert sample <= population
    assert Counter(row[1:] for row in sample) == {
        row[1:]: min(row[3], 10) for row in population
    }


def test_sample_depends_on_seed_and_ignores_duplicates(spark):
    log_df = create_df(
        spark,
        MIGRATION_LOG,
        *(make_log_row(f"c.d.t{n}", "SUCCESS", 1) for n in range(200)),
    )
    duplicated_df = log_df.union(
        log_df.where(col("target_table") < "c.d.t15")
    ).repartition(3)
    assert to_multiset(sample_migrated(log_df)) == to_multiset(
        sample_migrated(duplicated_df)
    )
    assert to_multiset(sample_migrated(log_df)) != to_multiset(
        sample_migrated(log_df, seed=1)
    )
