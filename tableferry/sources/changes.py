"""A merge-on-read table whose upsert cost scales with the number of changed rows."""

from collections import defaultdict

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit
from pyspark.sql.types import StructType

from tableferry.functions.names import unique_name
from tableferry.sources.partitions import copy_partition_metadata
from tableferry.sources.tables import (
    DELIVERY_ID_COLUMN,
    append,
    create_delivery_table,
    read_table,
)

SEGMENTS_PER_FOLD = 8


class MergeOnReadTable:
    """Exposes the segments stored in ``<table>_changes`` as a merged view named ``table``.

    ``merge`` is SQL that merges ``{rows}`` by key, and ``derive`` computes the view from the
    merged ``{rows}``. The merge must be idempotent so that a write can safely be interrupted or
    retried at any point.

    A writer compacts every ``SEGMENTS_PER_FOLD`` of its own segments at the same level into one,
    which keeps write amplification logarithmic. Segments from earlier writers remain in use.
    """

    def __init__(
        self,
        spark: SparkSession,
        table: str,
        schema: StructType,
        merge: str,
        derive: str,
    ):
        self.changes = f"{table}_changes"
        self._merge = merge
        self._own_segments: dict[int, list[str]] = defaultdict(list)
        create_delivery_table(spark, self.changes, schema)
        merge_query = merge.format(
            rows=f"(SELECT * EXCEPT ({DELIVERY_ID_COLUMN}) FROM {self.changes})"
        )
        spark.sql(
            f"CREATE OR REPLACE VIEW {table} AS {derive.format(rows=f'({merge_query})')}"
        )

    def upsert(self, rows: DataFrame) -> None:
        """Merge the incoming rows by key and append them, without looking up existing rows."""
        self._add(rows, folds=0)

    def _add(self, rows: DataFrame, folds: int) -> None:
        spark = rows.sparkSession
        segments = self._own_segments[folds]
        segments.append(unique_name("segment"))
        merged_df = spark.sql(self._merge, rows=rows)
        append(
            merged_df.withColumn(DELIVERY_ID_COLUMN, lit(segments[-1])), self.changes
        )
        if len(segments) >= SEGMENTS_PER_FOLD:
            to_compact_df = read_table(spark, self.changes).filter(
                col(DELIVERY_ID_COLUMN).isin(segments)
            )
            self._add(to_compact_df.drop(DELIVERY_ID_COLUMN), folds + 1)
            copy_partition_metadata(
                spark, self.changes, ({DELIVERY_ID_COLUMN: name} for name in segments)
            )
            segments.clear()
