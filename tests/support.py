"""Helpers for building small test inputs and comparing results as multisets of rows."""

import math
from collections import Counter
from datetime import UTC, datetime, timedelta
from functools import cache
from pathlib import Path

import duckdb
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from tableferry.operators.descriptions import DETAILS_MARKER
from tableferry.schemas import MAPPING
from tableferry.sources.statements import create_local_dataframe

START_TIME = datetime(2025, 1, 1, tzinfo=UTC)


def timestamp_at_hour(hour: float) -> datetime:
    return START_TIME + timedelta(hours=hour)


def create_df(
    spark: SparkSession, schema: StructType | str, *rows: tuple | dict
) -> DataFrame:
    """Create a DataFrame from dicts or tuples, filling missing columns with nulls."""
    schema = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    records = [
        row if isinstance(row, dict) else dict(zip(schema.names, row)) for row in rows
    ]
    return create_local_dataframe(spark, records, schema)


def move(
    source: str,
    target: str | None = None,
    kind: str | None = "EXTERNAL",
    provider: str | None = "parquet",
    location: str | None = "file:/somewhere",
) -> dict:
    """Build a mapping row for ``database.table``, targeting the same name in catalog ``main`` by default."""
    name_parts = [
        "hive_metastore",
        *source.split("."),
        *(target or f"main.{source}").split("."),
    ]
    return dict(
        zip(MAPPING.names, [*name_parts, kind, provider, location], strict=True)
    )


def make_log_row(target: str, status: str, batch_id: int, **overrides: object) -> dict:
    """Build a log row for a non-dry run that started ``batch_id`` hours after ``START_TIME``."""
    return {
        "source_table": f"hive_metastore.{target.partition('.')[2]}",
        "target_table": target,
        "table_type": "EXTERNAL",
        "status": status,
        "dry_run": False,
        "batch_id": batch_id,
        "execution_time": timestamp_at_hour(batch_id),
        **overrides,
    }


def make_describe_rows(
    qualified_name: str, hour: float, *lines: tuple[str | None, str | None]
) -> list[tuple]:
    """Build the output rows of a single DESCRIBE call for ``database.table``."""
    return [
        (*qualified_name.split("."), timestamp_at_hour(hour), ordinal, *line)
        for ordinal, line in enumerate(lines)
    ]


def make_complete_describe_rows(
    qualified_name: str, hour: float, columns: dict | None = None, **details: str
) -> list[tuple]:
    lines = [*(columns or {}).items(), ("", ""), (DETAILS_MARKER, ""), *details.items()]
    return make_describe_rows(qualified_name, hour, *lines)


def _to_comparable(value: object) -> object:
    if isinstance(value, float):
        return "NaN" if math.isnan(value) else float(f"{value:.10g}")
    if isinstance(value, dict):
        return tuple(map(_to_comparable, value.values()))
    return (
        tuple(map(_to_comparable, value)) if isinstance(value, list | tuple) else value
    )


def to_multiset(data: DataFrame | pa.Table) -> Counter:
    """Return the rows as a multiset of tuples."""
    table = data.toArrow() if isinstance(data, DataFrame) else data
    return Counter(map(_to_comparable, table.to_pylist()))


def assert_rows_equal(df: DataFrame, *expected: tuple) -> None:
    assert to_multiset(df) == Counter(expected)


@cache
def duck(data_dir: str) -> duckdb.DuckDBPyConnection:
    """Return a DuckDB connection with a view for each Parquet dataset in ``data_dir``."""
    connection = duckdb.connect()
    connection.execute("SET timezone = 'UTC'")
    for path in Path(data_dir).glob("*.parquet"):
        connection.execute(f"CREATE VIEW {path.stem} AS FROM '{path}'")
    return connection


def run_sql(data_dir: str, sql: str) -> pa.Table:
    return duck(data_dir).sql(sql).to_arrow_table()


def assert_matches_sql(actual: DataFrame | pa.Table, data_dir: str, sql: str) -> None:
    expected = run_sql(data_dir, sql)
    assert actual.schema.names == expected.column_names
    actual_rows = to_multiset(actual)
    expected_rows = to_multiset(expected)
    assert (
        (actual_rows - expected_rows).most_common(3)
        == (expected_rows - actual_rows).most_common(3)
        == []
    )


def get_executed_plan(df: DataFrame) -> str:
    return df._jdf.queryExecution().executedPlan().toString()
