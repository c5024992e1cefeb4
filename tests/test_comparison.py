"""Tests for comparing target tables with their sources and refreshing them."""

import pytest

from tableferry.errors import MigrationError
from tableferry.plans.refresh import refresh_copy
from tableferry.sources import tables
from tests.support import to_multiset, create_df

DIFFERENT_VALUES = {
    "a string, b string": [
        (None, None),
        ("", None),
        (None, ""),
        ("ab", "c"),
        ("a", "bc"),
    ],
    "a array<string>": [
        (None,),
        ([],),
        ([None],),
        ([""],),
        (["x", None],),
        ([None, "x"],),
    ],
    "a array<array<int>>": [([[1], [2]],), ([[1, 2]],), ([[], [1, 2]],), ([[2], [1]],)],
    "a struct<x:int,y:int>": [(None,), ({},), ({"x": 1},), ({"y": 1},)],
    "`a.b` map<string,string>": [(None,), ({},), ({"k": None},), ({"k": ""},)],
}


SCHEMA = "id int, note string, site string"
SOURCE_ROWS = [
    (1, "a", "same"),
    (2, "b", "007"),
    (2, "b", "007"),
    (3, None, None),
    (4, "d", "a/b=%"),
]
TARGET_ROWS = [(1, "a", "same"), (2, "b", "007"), (3, "", ""), (5, "e", "it's gone")]


def test_refresh_recovers_from_interruption_and_preserves_unchanged_partitions(
    spark, table, monkeypatch
):
    def raise_interrupt(*_):
        raise InterruptedError

    source_df = create_df(spark, SCHEMA, *SOURCE_ROWS)
    original_files = tables.overwrite_table(
        create_df(spark, SCHEMA, *TARGET_ROWS), table, ["site"]
    ).inputFiles()
    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(tables, "append", raise_interrupt)
        refresh_copy(source_df, table)

    refresh_copy(source_df, table)
    assert to_multiset(spark.table(table)) == to_multiset(source_df)
    retained_files = set(original_files) & set(spark.table(table).inputFiles())
    assert retained_files == {path for path in original_files if "site=same" in path}
    assert {row.change for row in refresh_copy(source_df, table).collect()} == {"KEPT"}


def test_refresh_rejects_unpartitioned_table(spark, table):
    df = tables.overwrite_table(create_df(spark, SCHEMA, *TARGET_ROWS), table)
    with pytest.raises(MigrationError, match="partitioned"):
        refresh_copy(df, table)
