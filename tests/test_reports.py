"""Compare each report expressible in SQL with its reference query on the sample datasets."""

from concurrent.futures import ThreadPoolExecutor

import pytest

from tableferry.cli import REPORTS
from tableferry.queries import audit, inventory, planning
from tableferry.queries.sql import SQL_FOLDER, load_statement
from tests.support import assert_matches_sql, get_executed_plan

EXACT_REPORTS = [name for name in REPORTS if (SQL_FOLDER / f"{name}.sql").exists()]


@pytest.fixture(scope="module")
def results(request, spark, data_dir):
    """Map each selected report to a future holding its rows and executed plan.

    Reports run concurrently because a single report leaves cores idle.
    """

    def run_report(name: str) -> tuple:
        report_df = REPORTS[name](spark, data_dir)
        return report_df.toArrow(), get_executed_plan(report_df)

    tests = (test for test in request.session.items if "results" in test.fixturenames)
    report_names = [test.callspec.params["name"] for test in tests]
    with ThreadPoolExecutor(4) as pool:
        return {name: pool.submit(run_report, name) for name in report_names}


@pytest.mark.parametrize("name", EXACT_REPORTS)
def test_report_matches_sql_and_avoids_expensive_operators(results, data_dir, name):
    arrow_table, plan = results[name].result()
    assert_matches_sql(arrow_table, data_dir, load_statement(name))
    for operator in ("CartesianProduct", "BroadcastNestedLoopJoin", "Python"):
        assert operator not in plan


@pytest.mark.parametrize(
    ("report", "pushed"),
    [
        (planning.route_views, "EqualTo(table_type,VIEW)"),
        (planning.route_external, "StringStartsWith(table_location"),
        (audit.batch_report, "EqualTo(batch_id,"),
        (inventory.inventory_profile, "In(col_name"),
    ],
)
def test_filters_are_pushed_down_to_file_scan(spark, data_dir, report, pushed):
    assert pushed in get_executed_plan(report(spark, data_dir))


def test_migration_plan_does_not_shuffle(spark, data_dir):
    assert "Exchange" not in get_executed_plan(planning.migration_plan(spark, data_dir))
