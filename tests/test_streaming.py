"""Tests for streaming jobs with late data, duplicates and restarts after a mid-batch failure."""

import uuid
from datetime import date

import pytest
from pyspark.sql import DataFrame

from tableferry.schemas import DESCRIBE_ROWS, MAPPING, MIGRATION_LOG
from tableferry.sources.datasets import read_parquet_stream
from tableferry.sources.tables import read_deliveries, read_table
from tableferry.streaming import intake, monitoring
from tableferry.streaming.sinks import StreamOptions
from tests.support import (
    assert_rows_equal,
    to_multiset,
    make_complete_describe_rows,
    create_df,
    timestamp_at_hour,
    make_log_row,
    move,
)


@pytest.fixture
def deliver(spark, tmp_path):
    """Return a function that feeds a DataFrame to a job as one micro-batch.

    Every batch after the first is replayed to simulate crash recovery.
    """
    input_dir = str(tmp_path / "inbox")
    checkpoint_dir = tmp_path / "progress"

    def run_and_replay_batch(batch_df: DataFrame, job, *job_args) -> None:
        def run_query() -> int:
            options = StreamOptions(str(checkpoint_dir))
            query = job(
                read_parquet_stream(spark, input_dir, batch_df.schema),
                *job_args,
                options,
            )
            query.awaitTermination()
            return query.recentProgress[0].batchId

        batch_df.coalesce(1).write.parquet(f"{input_dir}/{uuid.uuid4()}")
        batch_id = run_query()
        if batch_id == 0:
            return
        for commit_file in (f"{batch_id}", f".{batch_id}.crc"):
            (checkpoint_dir / "commits" / commit_file).unlink()
        assert run_query() == batch_id

    return run_and_replay_batch


def create_log_df(spark, *rows: dict) -> DataFrame:
    return create_df(spark, MIGRATION_LOG, *rows)


def test_describe_output_is_merged_across_batches(spark, deliver, table):
    split_rows = make_complete_describe_rows(
        "d.split", 2, {"Location": "string"}, Type="VIEW"
    )
    first_batch = [
        *split_rows[:2],
        split_rows[-1],
        *make_complete_describe_rows("d.late", 5, Type="NEWER"),
        *make_complete_describe_rows("d.undone", 1, Type="OLDER"),
        *make_complete_describe_rows("d.undone", 2, Type="NEWER"),
    ]
    error_row = (
        "d",
        "undone",
        timestamp_at_hour(2),
        99,
        None,
        None,
        None,
        "lost the connection",
    )
    second_batch = [
        split_rows[2],
        *make_complete_describe_rows("d.late", 1, Type="OLDER", Location="x"),
        error_row,
    ]
    for rows in (first_batch, second_batch):
        deliver(
            create_df(spark, DESCRIBE_ROWS, *rows), intake.follow_descriptions, table
        )
    assert_rows_equal(
        spark.table(table).drop("db_name", "table_provider"),
        ("split", timestamp_at_hour(2), "VIEW", ""),
        ("late", timestamp_at_hour(5), "NEWER", ""),
        ("undone", timestamp_at_hour(1), "OLDER", ""),
    )


def test_mapping_rows_are_planned_or_quarantined_exactly_once(spark, deliver, table):
    mapping_df = create_df(
        spark, MAPPING, move("d.t", " Main.d.t"), move("d.u", "hive_metastore.d.u"), {}
    )
    for _ in range(2):
        deliver(mapping_df, intake.plan_arriving_rows, table, f"{table}_aside")
    output_dfs = (read_deliveries(spark, name) for name in (table, f"{table}_aside"))
    assert_rows_equal(
        intake.count_outcomes(*output_dfs),
        ("main", "REGISTER", False, 2),
        ("hive_metastore", "RESERVED_TARGET", True, 2),
        ("", "MISSING_NAME", True, 2),
    )


def test_incoming_rows_are_copied_exactly_once(spark, deliver, tmp_path):
    rows = [("d.t", [None], "007"), ("d.t", [None], "007"), ("d.unknown", None, None)]
    source_df = create_df(
        spark, "object_name string, tags array<string>, site string", *rows
    )
    targets_df = create_df(
        spark, "object_name string, target_name string", ("d.t", "c.d.t")
    )
    output_dir = str(tmp_path / "copies")
    for _ in range(2):
        deliver(source_df, intake.copy_arriving_rows, targets_df, output_dir, ["site"])
    copied_df = intake.read_copied_rows(spark, output_dir, source_df.schema)
    assert to_multiset(copied_df.select(*source_df.columns, "target_name")) == {
        ("d.t", (None,), "007", "c.d.t"): 4,
        ("d.unknown", None, None, None): 2,
    }


def test_log_rows_are_deduplicated_regardless_of_lateness(spark, deliver, table):
    old_row = make_log_row("c.d.t", "ERROR", 1)
    other_rows = [
        {**old_row, "description": ""},
        make_log_row("C.d.t", "ERROR", 1),
        make_log_row("c.d.t", "", 9_999),
    ]
    deliver(
        create_log_df(spark, old_row, old_row, other_rows[-1]),
        monitoring.collect_log,
        table,
    )
    deliver(create_log_df(spark, old_row, *other_rows), monitoring.collect_log, table)
    assert to_multiset(read_table(spark, table)) == to_multiset(
        create_log_df(spark, old_row, *other_rows)
    )


def test_late_row_updates_first_success_but_not_latest_status(spark, deliver, table):
    latest_rows = [
        make_log_row("c.d.t", status, 5) for status in ("SUCCESS", "ZONE_REFUSED")
    ]
    late_arriving_rows = [
        make_log_row("C.D.T", "SUCCESS", 1),
        make_log_row("c.d.t", "DRY_RUN", 9, dry_run=True),
    ]
    for rows in (latest_rows, late_arriving_rows):
        deliver(create_log_df(spark, *rows), monitoring.track_statuses, table)
    assert_rows_equal(
        spark.table(table),
        ("c.d.t", "ZONE_REFUSED", 5, timestamp_at_hour(5), timestamp_at_hour(1)),
    )


def test_late_rows_update_failure_rate(spark, deliver, table, tmp_path):
    failure_row = make_log_row("c.d.t", "ERROR", 1)
    for rows in (
        [failure_row, make_log_row("x", "", 24)],
        [failure_row, make_log_row("C.d.u", "SUCCESS", 2)],
    ):
        deliver(create_log_df(spark, *rows), monitoring.watch_failure_rate, table)
    assert_rows_equal(
        spark.table(table),
        ("c", date(2025, 1, 1), 2, 1, 0.5, False),
        ("x", date(2025, 1, 2), 1, 1, 1.0, True),
    )
    state_partitions = list((tmp_path / "progress" / "state" / "0").glob("[0-9]*"))
    assert len(state_partitions) == int(spark.conf.get("spark.sql.shuffle.partitions"))


def test_late_dry_run_clears_unassessed_flag(spark, deliver, table):
    dry_runs = {
        "week": ("DRY_RUN", 200 - 168),
        "instant": ("DRY_RUN", 200),
        "stale": ("DRY_RUN", 200 - 169),
        "after": ("DRY_RUN", 201),
        "refused": ("NO_LOCATION", 199),
        "skipped": ("", 199),
    }
    attempt_rows = [make_log_row(name, "SUCCESS", 200) for name in dry_runs]
    dry_run_rows = [
        make_log_row(name, *status_and_hour, dry_run=True)
        for name, status_and_hour in dry_runs.items()
    ]
    for rows in (attempt_rows, dry_run_rows):
        deliver(create_log_df(spark, *rows), monitoring.flag_unassessed, table)
    assert_rows_equal(
        spark.table(table).drop("execution_time"),
        ("refused", "FAILED_DRY_RUN"),
        *((name, "NOT_ASSESSED") for name in ("stale", "after", "skipped")),
    )
