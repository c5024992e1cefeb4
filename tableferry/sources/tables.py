"""Table write utilities that avoid data loss on interruption and duplicates on retry.

Table names are SQL identifiers resolved by the session, quoted where necessary.
"""

import re
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, struct
from pyspark.sql.types import StructField, StructType

from tableferry.functions.names import quote_name, unique_name
from tableferry.operators.descriptions import DETAILS_MARKER
from tableferry.schemas import TEXT
from tableferry.sources.partitions import partition_clause

DEFAULT_FORMAT = "parquet"
DELIVERY_ID_COLUMN = "delivery_id"

_LAST_NAME_PART = re.compile(r"\.(?:\w+|(?:`[^`]*`)+)\Z")


def get_table_details(spark: SparkSession, table: str) -> dict[str, str]:
    """Return a table's catalog metadata, such as ``Type`` and ``Location``."""
    entries = [
        (row[0], row[1]) for row in spark.sql(f"DESCRIBE EXTENDED {table}").collect()
    ]
    return dict(entries[[key for key, _ in entries].index(DETAILS_MARKER) :])


def read_table(spark: SparkSession, table: str) -> DataFrame:
    """Refresh and read a table so that writes from other sessions are visible."""
    spark.catalog.refreshTable(table)
    return spark.table(table)


def _ensure_parent_database(spark: SparkSession, table: str) -> None:
    database = _LAST_NAME_PART.sub("", table)
    if database != table:
        spark.sql(f"CREATE DATABASE IF NOT EXISTS {database}")


def create_if_absent(
    spark: SparkSession,
    table: str,
    schema: StructType,
    partition_by: Sequence[str] = (),
    table_format: str = DEFAULT_FORMAT,
) -> None:
    """Create a table and its database if they do not exist."""
    _ensure_parent_database(spark, table)
    columns_ddl = schema.toNullable().toDDL()
    statement = (
        f"CREATE TABLE IF NOT EXISTS {table} ({columns_ddl}) USING {table_format}"
    )
    if partition_by:
        statement += f" PARTITIONED BY ({', '.join(map(quote_name, partition_by))})"
    spark.sql(statement)


def append(rows: DataFrame, table: str) -> None:
    """Append rows to an existing table, matching columns by name."""
    columns = rows.sparkSession.table(table).columns
    rows.select(*map(quote_name, columns)).write.insertInto(table)


def overwrite_table(
    rows: DataFrame, table: str, partition_by: Sequence[str] = ()
) -> DataFrame:
    """Overwrite a derived table with the given rows and return it as a DataFrame."""
    spark = rows.sparkSession
    _ensure_parent_database(spark, table)
    if partition_by:
        rows = rows.hint("rebalance", *partition_by)
    rows.write.format("parquet").partitionBy(*partition_by).mode(
        "overwrite"
    ).saveAsTable(table)
    return spark.table(table)


def create_delivery_table(
    spark: SparkSession,
    table: str,
    schema: StructType,
    table_format: str = DEFAULT_FORMAT,
) -> None:
    """Create a table partitioned by delivery ID for :func:`append_idempotently`, if absent."""
    delivery_schema = StructType([*schema, StructField(DELIVERY_ID_COLUMN, TEXT)])
    create_if_absent(spark, table, delivery_schema, [DELIVERY_ID_COLUMN], table_format)


def _append_missing_rows(rows: DataFrame, table: str, delivery_id: str) -> None:
    """Record the expected copies of each row in a ledger table, then append any missing ones."""
    spark = rows.sparkSession
    ledger_table = re.sub(r"(`?)\Z", r"_deliveries\1", table, count=1)
    existing_df = read_table(spark, table).select(*map(quote_name, rows.columns))

    def read_expected_rows() -> DataFrame:
        return (
            read_table(spark, ledger_table)
            .filter(col(DELIVERY_ID_COLUMN) == delivery_id)
            .drop(DELIVERY_ID_COLUMN)
        )

    create_delivery_table(spark, ledger_table, rows.schema)
    if read_expected_rows().isEmpty():
        existing_structs_df, new_structs_df = (
            df.select(struct("*").alias("row")) for df in (existing_df, rows)
        )
        matched_df = existing_structs_df.join(
            new_structs_df.distinct(), "row", "left_semi"
        ).select("row.*")
        append_idempotently(matched_df.union(rows), ledger_table, delivery_id)
    append(read_expected_rows().exceptAll(existing_df), table)


def append_idempotently(rows: DataFrame, table: str, delivery_id: str) -> None:
    """Append rows so that retrying with the same delivery ID does not create duplicates.

    For tables created by :func:`create_delivery_table`, a retry overwrites the delivery's
    partition. Other tables keep their format and schema, and deliveries are tracked in a separate
    ``<table>_deliveries`` ledger table.
    """
    spark = rows.sparkSession
    temp_view = unique_name("delivery")
    if DELIVERY_ID_COLUMN not in spark.table(table).columns:
        _append_missing_rows(rows, table, delivery_id)
        return
    rows.createTempView(temp_view)
    try:
        partition_spec = partition_clause({DELIVERY_ID_COLUMN: delivery_id})
        spark.sql(
            f"INSERT OVERWRITE {table} {partition_spec} BY NAME SELECT * FROM {temp_view}"
        )
    finally:
        spark.catalog.dropTempView(temp_view)


def read_deliveries(spark: SparkSession, table: str) -> DataFrame:
    """Read all rows written by :func:`append_idempotently`, without the delivery ID column."""
    return read_table(spark, table).drop(DELIVERY_ID_COLUMN)
