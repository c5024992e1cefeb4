"""Reports derived only from the migration log: batches, failures and attempt history.

The log is aggregated to one row per target and run before any window over a target's history.
This bounds each window partition by the number of runs, however many log rows a target has.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_and,
    bool_or,
    coalesce,
    col,
    count,
    count_distinct,
    count_if,
    lit,
    regexp_replace,
    row_number,
    struct,
    substring_index,
    unix_micros,
    when,
    xxhash64,
)

from tableferry.errors import MigrationError
from tableferry.functions.digests import DIGEST_HALVES, row_digest
from tableferry.functions.log_rows import (
    DRY_RUN_PASSED,
    NOT_ASSESSED,
    SUCCESS,
    is_failure,
    is_real_run,
    is_real_run_success,
)
from tableferry.functions.names import first_name_part
from tableferry.functions.values import MICROS_PER_HOUR, lowered, or_empty
from tableferry.operators.skew import skew_aware_join
from tableferry.schemas import MIGRATION_LOG


def get_next_batch_id(log: DataFrame) -> DataFrame:
    """Return one row with the next ``batch_id``: the maximum plus 1, or 1 if that is null or 0."""
    next_id = F.max("batch_id") + 1
    return log.agg(when(next_id != 0, next_id).otherwise(1).alias("batch_id"))


def get_batch_rows(log: DataFrame, batch_id: int | None = None) -> DataFrame:
    """Return one batch, by default the latest. Filters on a literal to allow row group pruning."""
    if batch_id is None:
        batch_id = log.agg(F.max("batch_id")).first()[0]
    return log.filter(col("batch_id") == lit(batch_id))


def require_owner(owner: str | None) -> str:
    if owner is None or not owner.strip():
        raise MigrationError("Name the principal that will own the migrated objects")
    return owner


def get_ownership_changes(
    log: DataFrame, owner: str | None, batch_id: int | None = None
) -> DataFrame:
    """Return a batch's real-run targets with their new owner. ``status`` identifies failures."""
    new_owner = lit(require_owner(owner)).alias("owner")
    return (
        get_batch_rows(log, batch_id)
        .filter(is_real_run())
        .select("target_table", "status", new_owner)
    )


def summarize_batches(log: DataFrame) -> DataFrame:
    """Return one summary row per batch. ``runs`` above 1 means multiple runs used the same id."""
    status = col("status")
    group_keys = (
        "batch_id",
        "execution_time",
        "dry_run",
        "status",
        lowered("target_table"),
    )
    row_count = count("*").alias("copies")
    distinct_rows = log.groupBy(*group_keys, *row_digest(MIGRATION_LOG)).agg(row_count)
    return distinct_rows.groupBy("batch_id").agg(
        count_distinct("execution_time").alias("runs"),
        F.min("execution_time").alias("started_at"),
        bool_or(is_real_run()).alias("has_real"),
        F.sum("copies").alias("log_rows"),
        F.sum(col("copies") - 1).alias("repeated_rows"),
        count_distinct("target_table").alias("targets"),
        count_if(status.isin(SUCCESS, DRY_RUN_PASSED)).alias("passed"),
        count_if(status == NOT_ASSESSED).alias("unassessed"),
        count_if(is_failure()).alias("failed"),
    )


def error_signature(description: Column | str) -> Column:
    """Return a message's first line, masking words that contain a digit, dot or slash with '#'."""
    first_line = substring_index(coalesce(description, lit("")), "\n", 1)
    return regexp_replace(first_line, r"(?<![^ ])[^ 0-9./]*+[0-9./][^ ]*+", "#")


def group_failures_by_signature(log: DataFrame) -> DataFrame:
    """Group failures by status and error signature, counting the unresolved targets of each."""
    execution_time = col("execution_time")
    failures_per_target = (
        log.filter(is_failure())
        .select(
            "status",
            error_signature("description").alias("signature"),
            lowered("target_table"),
            execution_time,
            *row_digest(MIGRATION_LOG),
        )
        .distinct()
        .drop(*DIGEST_HALVES)
        .groupBy("status", "signature", "target_table")
        .agg(
            count("*").alias("failures"),
            F.min(execution_time).alias("first"),
            F.max(execution_time).alias("last"),
        )
    )
    successes = (
        log.filter(is_real_run_success())
        .groupBy(lowered("target_table"))
        .agg(F.max(execution_time).alias("last_success"))
    )
    is_open = col("last_success").isNull() | (col("last_success") <= col("last"))
    return (
        skew_aware_join(failures_per_target, successes, "target_table")
        .groupBy("status", "signature")
        .agg(
            F.sum("failures").alias("failures"),
            count("*").alias("targets"),
            count_if(is_open).alias("open_targets"),
            F.min("first").alias("first_seen"),
            F.max("last").alias("last_seen"),
        )
    )


def get_real_run_attempts(log: DataFrame, *key_columns: str) -> DataFrame:
    """Return one row per real run and lowercased key, with ``succeeded`` if all its rows did."""
    return (
        log.filter(is_real_run())
        .groupBy(*map(lowered, key_columns), "execution_time")
        .agg(bool_and(col("status") == SUCCESS).alias("succeeded"))
    )


def score_dry_runs(log: DataFrame) -> DataFrame:
    """Count dry-run statuses by the outcome of the next real attempt on the same target."""
    execution_time = col("execution_time")
    is_dry_run = col("dry_run")
    dry_status = when(is_dry_run, col("status")).alias("dry_status")
    events = log.groupBy(
        lowered("target_table"), execution_time, "dry_run", dry_status
    ).agg(bool_and(col("status") == SUCCESS).alias("succeeded"))
    # Break ties on dry_run so a real attempt with the same timestamp does not count as later.
    latest_first_window = Window.partitionBy("target_table").orderBy(
        execution_time.desc(), is_dry_run.desc()
    )
    next_attempt = F.min(when(~is_dry_run, struct(execution_time, "succeeded"))).over(
        latest_first_window
    )
    matched = events.withColumn("attempt", next_attempt)
    outcome = (
        when(col("attempt").isNull(), "NOT_RUN")
        .when(col("attempt.succeeded"), "SUCCEEDED")
        .otherwise("FAILED")
    )
    wait_micros = (
        unix_micros("attempt.execution_time") - unix_micros(execution_time)
    ).cast("decimal(28,0)")
    mean_wait_hours = F.sum(wait_micros).cast("double") / count("*") / MICROS_PER_HOUR
    return (
        matched.filter(is_dry_run)
        .groupBy("dry_status", outcome.alias("outcome"))
        .agg(count("*").alias("assessments"), mean_wait_hours.alias("mean_wait_hours"))
    )


def find_failure_streaks(log: DataFrame) -> DataFrame:
    """Return one row per streak of consecutive failed attempts on a target."""
    execution_time = col("execution_time")
    success_time = when(col("succeeded"), execution_time)
    target_window = Window.partitionBy("target_table")
    attempts = get_real_run_attempts(log, "target_table").select(
        "*",
        bool_or("succeeded")
        .over(target_window.orderBy(execution_time))
        .alias("is_regression"),
        F.min(success_time)
        .over(target_window.orderBy(execution_time.desc()))
        .alias("recovered_at"),
    )
    return (
        attempts.filter(~col("succeeded"))
        .groupBy("target_table", "recovered_at", "is_regression")
        .agg(
            F.min(execution_time).alias("started_at"),
            F.max(execution_time).alias("last_failed_at"),
            count("*").alias("attempts"),
        )
        .select(
            "target_table",
            "started_at",
            "last_failed_at",
            "attempts",
            "recovered_at",
            "is_regression",
        )
    )


def sample_migrated(log: DataFrame, per_group: int = 10, seed: int = 0) -> DataFrame:
    """Sample migrated targets uniformly per catalog and type. Deterministic for a given seed."""
    group_keys = ["target_catalog", "table_type"]
    targets = (
        log.filter(is_real_run_success())
        .groupBy(lowered("target_table"))
        .agg(F.max(or_empty("table_type")).alias("table_type"))
        .withColumn("target_catalog", first_name_part("target_table"))
    )
    # Spark pushes the row_number limit down to each task, before the shuffle.
    sort_key = xxhash64(lit(seed), "target_table")
    sample_rank = row_number().over(
        Window.partitionBy(*group_keys).orderBy(sort_key, "target_table")
    )
    sampled = targets.withColumn("draw", sample_rank).filter(col("draw") <= per_group)
    populations = targets.groupBy(*group_keys).agg(count("*").alias("population"))
    return sampled.join(populations, group_keys).select(
        "target_table", *group_keys, "population"
    )
