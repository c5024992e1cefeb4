"""Tests that compaction and upserts do not lose rows when interrupted."""

from pathlib import Path

import pytest
from tableferry.schemas import MIGRATION_LOG
from tableferry.sources import changes
from tableferry.sources.changes import MergeOnReadTable
from tableferry.sources.tables import (
    append,
    read_table,
    overwrite_table,
    get_table_details,
)
from tableferry.sources.versions import swap_table_contents
from tests.support import to_multiset


def list_data_files(spark, table: str) -> set[Path]:
    return set(
        Path(get_table_details(spark, table)["Location"].removeprefix("file:")).rglob(
            "part-*"
        )
    )


def test_swap_preserves_table_contents_on_write_failure(spark, table):
    original_df = overwrite_table(spark.range(10), table)
    with pytest.raises(Exception, match="stopped"):
        swap_table_contents(
            original_df.filter("id < 9 OR isnull(raise_error('stopped'))"), table
        )
    assert to_multiset(read_table(spark, table)) == to_multiset(spark.range(10))


def test_upsert_writes_incrementally_and_leaves_no_orphan_files(
    spark, table, monkeypatch
):
    def create_writer() -> MergeOnReadTable:
        schema = spark.range(0).schema
        return MergeOnReadTable(
            spark, table, schema, "SELECT DISTINCT * FROM {rows}", "FROM {rows}"
        )

    monkeypatch.setattr(changes, "SEGMENTS_PER_FOLD", 3)
    create_writer().upsert(spark.range(20_000))
    restarted_writer = create_writer()
    initial_files = list_data_files(spark, restarted_writer.changes)
    restarted_writer.upsert(spark.range(19_990, 20_040))
    assert (
        spark.read.parquet(
            *map(str, list_data_files(spark, restarted_writer.changes) - initial_files)
        ).count()
        == 50
    )

    for _ in range(2):
        restarted_writer.upsert(spark.range(19_990, 20_040))
    changes_df = read_table(spark, restarted_writer.changes)
    assert changes_df.count() == 20_050
    assert len(changes_df.inputFiles()) == len(
        list_data_files(spark, restarted_writer.changes)
    )
    assert to_multiset(spark.table(table)) == to_multiset(spark.range(20_040))
