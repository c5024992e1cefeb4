"""Tests for migration log reports, covering edge cases that the sample data may miss."""

from datetime import date

import pytest

from tableferry.errors import MigrationError
from tableferry.operators import audit, progress
from tableferry.operators.mapping import to_moves
from tableferry.plans.planning import write_retry_mapping
from tableferry.schemas import MAPPING, MIGRATION_LOG
from tableferry.session import changed_settings
from tests.support import (
    assert_rows_equal,
    create_df,
    timestamp_at_hour,
    make_log_row,
    move,
)


@pytest.mark.parametrize(
    ("batches", "following"), [([], 1), ([1, 7, 2], 8), ([-1], 1), ([-5], -4)]
)
def test_returns_next_batch_id(spark, batches, following):
    log = create_df(
        spark,
        MIGRATION_LOG,
        *(make_log_row("c.d.t", "", batch_id) for batch_id in batches),
    )
    assert_rows_equal(audit.get_next_batch_id(log), (following,))


def test_empty_log_has_no_latest_batch(spark):
    assert audit.get_batch_rows(create_df(spark, MIGRATION_LOG)).isEmpty()


@pytest.mark.parametrize("owner", [None, "", " \t"])
def test_rejects_blank_owner(spark, owner):
    with pytest.raises(MigrationError):
        audit.get_ownership_changes(create_df(spark, MIGRATION_LOG), owner)


def test_matches_dry_run_to_first_strictly_later_attempt(spark):
    log = create_df(
        spark,
        MIGRATION_LOG,
        *(
            make_log_row("c.d.T", "DRY_RUN", batch_id, dry_run=True)
            for batch_id in (1, 2, 2, 9)
        ),
        make_log_row("c.d.t", "SUCCESS", 1),
        make_log_row("c.d.t", "SUCCESS", 5),
        make_log_row("c.d.t", "ERROR", 5),
        make_log_row("c.d.t", "SUCCESS", 9),
    )
    assert_rows_equal(
        audit.score_dry_runs(log),
        ("DRY_RUN", "FAILED", 2, 3.5),
        ("DRY_RUN", "NOT_RUN", 1, None),
    )


def test_failure_streaks_end_on_success(spark):
    statuses = ["ERROR", "", "SUCCESS", "SUCCESS", "success"]
    log = create_df(
        spark,
        MIGRATION_LOG,
        *(
            make_log_row("c.d.t", status, batch_id)
            for batch_id, status in enumerate(statuses)
        ),
    )
    assert_rows_equal(
        audit.find_failure_streaks(log).drop("target_table"),
        (timestamp_at_hour(0), timestamp_at_hour(1), 2, timestamp_at_hour(2), False),
        (timestamp_at_hour(4), timestamp_at_hour(4), 1, None, True),
    )


def test_daily_progress_uses_utc_regardless_of_session_time_zone(spark):
    moves = to_moves(
        create_df(spark, MAPPING, move("d.a"), move("d.b"), move("d.never"))
    )
    rows = [
        make_log_row(f"main.d.{name}", "SUCCESS", hour)
        for name, hour in zip("aba", (23, 24, 99))
    ]
    with changed_settings(spark, {"spark.sql.session.timeZone": "Pacific/Auckland"}):
        assert_rows_equal(
            progress.compute_daily_progress(
                moves, create_df(spark, MIGRATION_LOG, *rows)
            ),
            ("main", date(2025, 1, 1), 1, 1, 2),
            ("main", date(2025, 1, 2), 1, 2, 1),
        )


def test_writes_pending_objects_to_retry_mapping(spark, table):
    mapping = create_df(
        spark, MAPPING, move("d.done"), move("d.New"), move("d.new"), move("d.broke")
    )
    log = create_df(
        spark,
        MIGRATION_LOG,
        make_log_row("main.d.done", "SUCCESS", 1),
        make_log_row("main.d.broke", "SUCCESS", 1),
        make_log_row("main.d.broke", "ERROR", 2),
        make_log_row("main.d.new", "DRY_RUN", 3, dry_run=True),
    )
    pending_df = write_retry_mapping(mapping, log, table).select(
        "target_name", "reason"
    )
    assert_rows_equal(
        pending_df, ("main.d.new", "NEVER_TRIED"), ("main.d.broke", "REGRESSED")
    )
    assert_rows_equal(
        spark.table(table),
        *(tuple(move(name).values()) for name in ("d.new", "d.broke")),
    )
