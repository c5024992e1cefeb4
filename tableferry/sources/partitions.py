"""Manage a table's partition metadata in the catalog."""

from collections.abc import Iterable, Mapping
from itertools import batched, dropwhile
from urllib.parse import unquote

from pyspark.sql import Row, SparkSession

from tableferry.functions.names import quote_name, quote_text
from tableferry.threads import parallel_map_unordered

Partition = Mapping[str, str | None]

# Hive's placeholder for null in partition names.
_NULL_VALUE = "__HIVE_DEFAULT_PARTITION__"
_DETAILS_MARKER = "# Detailed Partition Information"
_PARTITIONS_PER_STATEMENT = 100


def partition_clause(values: Partition) -> str:
    pairs = (
        f"{quote_name(column)} = {quote_text(value)}"
        for column, value in values.items()
    )
    return f"PARTITION ({', '.join(pairs)})"


def copy_partition_metadata(
    spark: SparkSession, table: str, partitions: Iterable[Partition]
) -> None:
    for batch in batched(partitions, _PARTITIONS_PER_STATEMENT):
        spark.sql(
            f"ALTER TABLE {table} DROP IF EXISTS {', '.join(map(partition_clause, batch))}"
        )


def mirror_partitions(spark: SparkSession, source: str, target: str) -> None:
    """Register the source's partitions, at their catalog locations, on a target that has none.

    Directory listings are unreliable: a moved or dropped partition may leave a stale folder.
    Partitions are streamed, described concurrently and added in batches.
    """

    def build_partition_ddl(row: Row) -> str:
        values = dict(map(unquote, level.split("=", 1)) for level in row[0].split("/"))
        describe_rows = spark.sql(
            f"DESCRIBE EXTENDED {source} {partition_clause(values)}"
        ).collect()
        details = dropwhile(
            lambda describe_row: describe_row[0] != _DETAILS_MARKER, describe_rows
        )
        location = next(value for key, value, _ in details if key == "Location")
        values = {
            key: None if value == _NULL_VALUE else value
            for key, value in values.items()
        }
        return f"{partition_clause(values)} LOCATION {quote_text(location)}"

    partition_rows = (
        spark.sql(f"SHOW PARTITIONS {source}").coalesce(1).toLocalIterator()
    )
    for batch in batched(
        parallel_map_unordered(spark, partition_rows, build_partition_ddl),
        _PARTITIONS_PER_STATEMENT,
    ):
        spark.sql(f"ALTER TABLE {target} ADD {' '.join(batch)}")
