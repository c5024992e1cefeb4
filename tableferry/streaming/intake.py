"""Streaming ingestion for migrations: scanned table descriptions, mapping rows and source rows."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count, lit, lower, trim
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructField, StructType

from tableferry.functions.values import or_empty
from tableferry.operators.descriptions import (
    IS_COMPLETE,
    STORAGE_DETAILS,
    detail_value_sql,
    summarize_calls,
    filter_detail_lines,
)
from tableferry.operators.mapping import (
    Policy,
    select_mapping_columns,
    row_validation_error,
    with_plan,
)
from tableferry.schemas import MAPPING, TEXT
from tableferry.sources import tables
from tableferry.streaming.sinks import StreamOptions, start_upsert_stream

_QUERY_ID_PROPERTY = "sql.streaming.queryId"

# Merge each DESCRIBE call's partial aggregates. Equivalent to aggregating all its lines at once.
_MERGE_CALLS_SQL = f"""
    SELECT db_name, table_name, described_at, min(marker_at) AS marker_at, max(error) AS error,
        {", ".join(f"max({name}) AS {name}" for name in STORAGE_DETAILS)}
    FROM {{rows}} GROUP BY db_name, table_name, described_at
"""
_LATEST_COMPLETE_CALLS_SQL = f"""
    SELECT db_name, table_name, newest.*
    FROM (
        SELECT db_name, table_name, max(struct(
            described_at, {", ".join(f"{detail_value_sql(name)} AS {name}" for name in STORAGE_DETAILS)}
        )) AS newest
        FROM {{rows}} WHERE {IS_COMPLETE} GROUP BY db_name, table_name
    )
"""


def follow_descriptions(
    lines: DataFrame, inventory_table: str, options: StreamOptions
) -> StreamingQuery:
    """Maintain one inventory row per object, based on its latest complete DESCRIBE call.

    Summaries of all calls are retained because a late-arriving error line can invalidate the
    latest call, requiring a fallback to an earlier one.
    """
    return start_upsert_stream(
        filter_detail_lines(lines, STORAGE_DETAILS),
        inventory_table,
        options,
        summarize=lambda batch_df: summarize_calls(batch_df, STORAGE_DETAILS),
        merge=_MERGE_CALLS_SQL,
        derive=_LATEST_COMPLETE_CALLS_SQL,
    )


def plan_arriving_rows(
    mapping: DataFrame,
    plan_table: str,
    quarantine_table: str,
    options: StreamOptions,
    policy: Policy = Policy(),
) -> StreamingQuery:
    """Append valid mapping rows to the plan and quarantine invalid rows with a reason.

    Each row is written exactly once. Validation is row-level only: detecting target collisions
    requires the full mapping, so it is left to the migration run.
    """
    validated_df = with_plan(select_mapping_columns(mapping), policy).withColumn(
        "reason", row_validation_error()
    )

    def split_by_validity(df: DataFrame) -> dict[str, DataFrame]:
        return {
            plan_table: df.filter("reason IS NULL").drop("reason"),
            quarantine_table: df.filter("reason IS NOT NULL").select(
                *MAPPING.names, "reason"
            ),
        }

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        # The query ID is tied to the checkpoint, so a new stream never reuses a delivery ID.
        query_id = batch_df.sparkSession.sparkContext.getLocalProperty(
            _QUERY_ID_PROPERTY
        )
        for table, output_df in split_by_validity(batch_df).items():
            tables.append_idempotently(output_df, table, f"{query_id}-{batch_id}")

    for table, output_df in split_by_validity(validated_df).items():
        tables.create_delivery_table(mapping.sparkSession, table, output_df.schema)
    return options.writer(validated_df).foreachBatch(process_batch).start()


def count_outcomes(plan_df: DataFrame, quarantine_df: DataFrame) -> DataFrame:
    """Count mapping rows by target catalog and planned action or quarantine reason."""

    def select_outcomes(
        df: DataFrame, outcome_column: str, is_quarantined: bool
    ) -> DataFrame:
        return df.select(
            lower(trim(or_empty("target_catalog"))).alias("target_catalog"),
            col(outcome_column).alias("outcome"),
            lit(is_quarantined).alias("is_quarantined"),
        )

    outcomes_df = select_outcomes(plan_df, "action", False).union(
        select_outcomes(quarantine_df, "reason", True)
    )
    return outcomes_df.groupBy(*outcomes_df.columns).agg(
        count("*").alias("mapping_rows")
    )


def copy_arriving_rows(
    rows: DataFrame,
    targets: DataFrame,
    folder: str,
    partition_by: Sequence[str],
    options: StreamOptions,
) -> StreamingQuery:
    """Append rows exactly once to ``folder``, partitioned by ``target_name`` and ``partition_by``.

    ``targets`` must have one row per ``object_name``; unmatched rows get a null ``target_name``.
    The file sink's metadata log hides files from uncommitted batches.
    """
    routed_df = rows.join(
        targets.select("object_name", "target_name"), "object_name", "left"
    )
    writer = (
        options.writer(routed_df)
        .format("parquet")
        .partitionBy("target_name", *partition_by)
    )
    return writer.start(folder)


def read_copied_rows(spark: SparkSession, folder: str, schema: StructType) -> DataFrame:
    """Read the output of :func:`copy_arriving_rows`.

    The explicit schema prevents partition values such as '007' from being inferred as numbers.
    """
    output_schema = StructType([*schema, StructField("target_name", TEXT)])
    return spark.read.schema(output_schema).parquet(folder)
