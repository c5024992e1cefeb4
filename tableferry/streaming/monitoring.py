"""Streaming jobs that monitor the migration log while runs are in progress."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    lit,
    timestamp_micros,
    unix_micros,
    when,
)
from pyspark.sql.streaming import StreamingQuery

from tableferry.functions.digests import DIGEST_HALVES, row_digest
from tableferry.functions.log_rows import (
    DRY_RUN_PASSED,
    NOT_ASSESSED,
    SUCCESS,
    is_real_run,
)
from tableferry.functions.names import first_name_part
from tableferry.functions.values import MICROS_PER_HOUR, lowered, utc_day
from tableferry.schemas import MIGRATION_LOG
from tableferry.sources import tables
from tableferry.sources.scratch import checkpointed_with
from tableferry.streaming.sinks import (
    StreamOptions,
    start_upsert_stream,
    use_rocksdb_state_store,
)

# Select the latest row per target. Within a run, a failure takes precedence over a success.
_LATEST_STATUSES_SQL = f"""
    SELECT target_table, latest.*, first_success_at
    FROM (
        SELECT target_table, min(first_success_at) AS first_success_at, min_by(
            struct(status, batch_id, execution_time),
            struct(-unix_micros(execution_time), status = '{SUCCESS}', status, ~batch_id)
        ) AS latest
        FROM {{rows}} GROUP BY target_table
    )
"""

# Daily counts increase monotonically, so the row with the highest counts is the latest.
_LATEST_RATES_SQL = """
    SELECT target_catalog, day, newest.*
    FROM (
        SELECT target_catalog, day, max(struct(outcomes, failures, failure_rate, is_alert)) newest
        FROM {rows} GROUP BY target_catalog, day
    )
"""


def collect_log(
    arriving: DataFrame, log_table: str, options: StreamOptions
) -> StreamingQuery:
    """Deduplicate incoming rows and append them to the log table, creating it if needed.

    Deduplicating against the table itself catches duplicates however late they arrive. Only
    existing rows in the batch's ID and time ranges are read, and only their digests are shuffled.
    """
    tables.create_if_absent(arriving.sparkSession, log_table, MIGRATION_LOG)
    execution_micros = unix_micros("execution_time")

    def process_batch(batch_df: DataFrame, _: int) -> None:
        deduplicated_df, batch_stats = checkpointed_with(
            batch_df.distinct().select(
                *MIGRATION_LOG.names, *row_digest(MIGRATION_LOG)
            ),
            rows=count("*"),
            first_id=F.min("batch_id"),
            last_id=F.max("batch_id"),
            first_time=F.min(execution_micros),
            last_time=F.max(execution_micros),
        )
        if not batch_stats["rows"]:
            return
        time_bounds = (
            timestamp_micros(lit(batch_stats[bound]))
            for bound in ("first_time", "last_time")
        )
        existing_digests_df = (
            tables.read_table(batch_df.sparkSession, log_table)
            .filter(
                col("batch_id").between(batch_stats["first_id"], batch_stats["last_id"])
            )
            .filter(col("execution_time").between(*time_bounds))
            .select(*row_digest(MIGRATION_LOG))
        )
        tables.append(
            deduplicated_df.join(
                existing_digests_df.distinct(), list(DIGEST_HALVES), "left_anti"
            ),
            log_table,
        )

    return (
        options.writer(arriving.select(*MIGRATION_LOG.names))
        .foreachBatch(process_batch)
        .start()
    )


def track_statuses(
    log: DataFrame, status_table: str, options: StreamOptions
) -> StreamingQuery:
    """Track each target's latest status and first success time, excluding dry runs."""
    execution_time = col("execution_time")
    success_time = when(col("status") == SUCCESS, execution_time).alias(
        "first_success_at"
    )
    statuses_df = log.filter(is_real_run()).select(
        lowered("target_table"), "status", "batch_id", execution_time, success_time
    )
    return start_upsert_stream(
        statuses_df, status_table, options, merge=_LATEST_STATUSES_SQL
    )


def watch_failure_rate(
    log: DataFrame, rates_table: str, options: StreamOptions, alert_above: float = 0.5
) -> StreamingQuery:
    """Track failure rates per target catalog and UTC day, flagging those above ``alert_above``.

    Dry runs are excluded. Previously seen outcomes are kept in Spark's state store, so the cost
    of a batch does not grow with daily volume.
    """
    group_keys = {
        "target_catalog": first_name_part("target_table"),
        "day": utc_day("execution_time"),
    }
    failure_count = count_if(col("status") != SUCCESS)
    failure_rate = col("failures") / col("outcomes")
    rates_df = (
        log.filter(is_real_run())
        .select(lowered("target_table"), "execution_time", "status")
        .dropDuplicates()
        .withColumns(group_keys)
        .groupBy(*group_keys)
        .agg(count("*").alias("outcomes"), failure_count.alias("failures"))
        .withColumns(
            {"failure_rate": failure_rate, "is_alert": failure_rate > alert_above}
        )
    )

    with use_rocksdb_state_store(log.sparkSession, options):
        return start_upsert_stream(
            rates_df, rates_table, options, merge=_LATEST_RATES_SQL
        )


def flag_unassessed(
    log: DataFrame, findings_table: str, options: StreamOptions, within_hours: int = 168
) -> StreamingQuery:
    """Flag external table migration attempts with no passing dry run in the prior ``within_hours``.

    A finding is retracted if a qualifying dry run arrives late.
    """
    execution_time = col("execution_time")
    status = col("status")
    is_external = col("table_type") == "EXTERNAL"
    is_relevant = when(is_real_run(), is_external).otherwise(status != NOT_ASSESSED)
    events_df = log.filter(is_relevant).select(
        lowered("target_table"),
        execution_time,
        is_real_run().alias("is_attempt"),
        (~is_real_run() & (status == DRY_RUN_PASSED)).alias("passed"),
    )

    # Events are deduplicated, so each target has at most three per run.
    findings_sql = f"""
        SELECT target_table, execution_time, if(assessed, 'FAILED_DRY_RUN', 'NOT_ASSESSED') finding
        FROM (
            SELECT *, max(passed) OVER recent AS cleared,
                max(NOT is_attempt) OVER recent AS assessed
            FROM {{rows}}
            WINDOW recent AS (
                PARTITION BY target_table ORDER BY unix_micros(execution_time)
                RANGE {within_hours * MICROS_PER_HOUR} PRECEDING
            )
        )
        WHERE is_attempt AND NOT cleared
    """
    return start_upsert_stream(events_df, findings_table, options, derive=findings_sql)
