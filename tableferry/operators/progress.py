"""Progress reports that compare the migration log with the mapping, views and target catalogs."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_last,
    bool_or,
    col,
    count,
    explode_outer,
    lit,
    lower,
    struct,
    when,
    zeroifnull,
)

from tableferry.functions.locations import strip_trailing_slashes
from tableferry.functions.log_rows import is_real_run_success
from tableferry.functions.names import qualify_with_source_catalog
from tableferry.functions.values import lowered, or_empty, utc_day
from tableferry.operators.audit import get_real_run_attempts
from tableferry.operators.mapping import ACTIONS_WITHOUT_TARGET, Policy, is_view
from tableferry.operators.skew import skew_aware_join
from tableferry.sources.scratch import checkpoint_reliably


def get_pending_moves(moves: DataFrame, log: DataFrame) -> DataFrame:
    """Return the distinct moves never attempted or whose latest attempt failed, with the reason."""
    execution_time = col("execution_time")
    attempt_history = (
        get_real_run_attempts(log, "source_table", "target_table")
        .withColumnsRenamed(
            {"source_table": "source_name", "target_table": "target_name"}
        )
        .groupBy("source_name", "target_name")
        .agg(
            count("*").alias("attempts"),
            F.max(execution_time).alias("last_attempt"),
            F.max(when(col("succeeded"), execution_time)).alias("last_success"),
        )
    )
    reason = (
        when(col("last_attempt").isNull(), "NEVER_TRIED")
        .when(col("last_success").isNull(), "FAILED")
        .when(col("last_success") < col("last_attempt"), "REGRESSED")
    )
    planned_moves = moves.filter(
        ~col("action").isin(*ACTIONS_WITHOUT_TARGET)
    ).distinct()
    return (
        skew_aware_join(planned_moves, attempt_history, ["source_name", "target_name"])
        .withColumns({"reason": reason, "attempts": zeroifnull("attempts")})
        .filter(col("reason").isNotNull())
        .drop("last_success")
    )


def compute_daily_progress(moves: DataFrame, log: DataFrame) -> DataFrame:
    """Return newly migrated, cumulative and remaining target counts per target catalog and day."""
    first_success = (
        log.filter(is_real_run_success())
        .groupBy(lower("target_table").alias("target_name"))
        .agg(utc_day(F.min("execution_time")).alias("day"))
    )
    daily_counts = (
        moves.select("target_catalog", "target_name")
        .distinct()
        .join(first_success, "target_name", "left")
        .groupBy("target_catalog", "day")
        .agg(count("*").alias("migrated"))
    )
    # Each window partition has one row per day; unmigrated targets are counted under a null day.
    catalog_window = Window.partitionBy("target_catalog")
    running_total = F.sum("migrated").over(
        catalog_window.orderBy(asc_nulls_last("day"))
    )
    return daily_counts.withColumns(
        {
            "migrated_total": running_total,
            "remaining": F.sum("migrated").over(catalog_window) - running_total,
        }
    ).filter(col("day").isNotNull())


def reconcile_targets(
    log: DataFrame, target_objects: DataFrame, owner: str, policy: Policy = Policy()
) -> DataFrame:
    """Return one ``finding`` per target that is logged as migrated or exists in the catalogs."""
    latest = F.max(
        struct("execution_time", or_empty("table_type"), or_empty("table_location"))
    )
    location = strip_trailing_slashes(or_empty("table_location"))
    expected_type = (
        when(is_view(), "VIEW")
        .when(policy.stays_in_place(), "EXTERNAL")
        .otherwise("MANAGED")
    )
    logged_targets = (
        log.filter(is_real_run_success())
        .groupBy(lower("target_table").alias("target_name"))
        .agg(latest.alias("latest"))
        .select("target_name", "latest.*")
        .select(
            "target_name",
            expected_type.alias("expected_type"),
            location.alias("expected_at"),
        )
    )
    location_mismatch = (col("expected_type") == "EXTERNAL") & (
        location != col("expected_at")
    )
    finding = (
        when(col("expected_type").isNull(), "UNLOGGED")
        .when(col("table_type").isNull(), "MISSING")
        .when(col("table_type") != col("expected_type"), "WRONG_TYPE")
        .when(location_mismatch, "WRONG_LOCATION")
        .when(~col("table_owner").eqNullSafe(owner), "WRONG_OWNER")
        .otherwise("OK")
    )
    return logged_targets.join(target_objects, "target_name", "full").select(
        "target_name", finding.alias("finding")
    )


def check_view_readiness(
    moves: DataFrame, view_references: DataFrame, log: DataFrame
) -> DataFrame:
    """Summarize the unmigrated dependencies of each pending, parseable view in scope.

    ``view_references`` is the result of
    :func:`tableferry.operators.view_text.extract_view_references`.
    """
    migrated = (
        log.filter(is_real_run_success()).select(lowered("source_table")).distinct()
    )
    pending_views = (
        moves.filter(is_view())
        .select(col("object_name").alias("view_name"))
        .distinct()
        .withColumn("source_table", qualify_with_source_catalog("view_name"))
        .join(migrated, "source_table", "left_anti")
    )
    dependencies = (
        view_references.filter(col("reads").isNotNull())
        .join(pending_views, "view_name")
        .select("view_name", explode_outer("reads").alias("dependency"))
        .withColumn("source_table", qualify_with_source_catalog("dependency"))
    )
    pending_dependency = when(col("has_moved").isNull(), col("dependency"))
    return (
        skew_aware_join(
            dependencies, migrated.withColumn("has_moved", lit(True)), "source_table"
        )
        .groupBy("view_name")
        .agg(
            count("dependency").alias("dependencies"),
            count(pending_dependency).alias("waiting_for"),
            F.min(pending_dependency).alias("first_waiting"),
            (count(pending_dependency) == 0).alias("is_ready"),
        )
    )


def check_source_retirement(
    log: DataFrame,
    dependencies: DataFrame,
    target_objects: DataFrame,
    policy: Policy = Policy(),
) -> DataFrame:
    """Report whether each migrated source is ``SAFE`` to drop, or why not. Drops nothing."""
    shares_files = (col("table_type") == "MANAGED") & policy.on_lasting_storage()
    successes = log.filter(is_real_run_success()).select(
        lowered("source_table"),
        lower("target_table").alias("target_name"),
        shares_files.alias("shares_files"),
    )
    existing_targets = target_objects.select("target_name", lit(True).alias("exists"))
    migrated_sources = checkpoint_reliably(
        skew_aware_join(successes, existing_targets, "target_name")
        .groupBy("source_table")
        .agg(
            bool_or("exists").alias("exists"),
            bool_or("shares_files").alias("shares_files"),
        )
    )
    pending_view_counts = (
        dependencies.withColumn(
            "source_table", qualify_with_source_catalog("view_name")
        )
        .join(migrated_sources, "source_table", "left_anti")
        .groupBy(qualify_with_source_catalog("dependency").alias("source_table"))
        .agg(count("*").alias("open_readers"))
    )
    verdict = (
        when(col("exists").isNull(), "TARGET_GONE")
        .when(col("shares_files"), "SHARES_FILES")
        .when(col("open_readers") > 0, "STILL_READ")
        .otherwise("SAFE")
    )
    return migrated_sources.join(pending_view_counts, "source_table", "left").select(
        "source_table",
        zeroifnull("open_readers").alias("open_readers"),
        verdict.alias("verdict"),
    )
