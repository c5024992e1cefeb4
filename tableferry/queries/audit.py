"""Migration log reports: run outcomes, pending work and target reconciliation."""

from pyspark.sql import DataFrame, SparkSession

from tableferry.operators import assessment, audit, mapping, progress, view_text
from tableferry.plans import planning
from tableferry.sources.datasets import read_dataset, read_datasets
from tableferry.sources.migration_log import MigrationLog
from tableferry.sources.scratch import allocate_scratch_table_name
from tableferry.sources.tables import overwrite_table

DEFAULT_OWNER = "data_stewards"


def _log(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_dataset(spark, data_dir, "migration_log")


def _read_valid_moves(spark: SparkSession, data_dir: str) -> DataFrame:
    return mapping.get_valid_moves(read_dataset(spark, data_dir, "table_mapping"))


def log_from_history(spark: SparkSession, data_dir: str) -> MigrationLog:
    """Create a log table seeded with the rows from all previous runs."""
    log = MigrationLog(spark, allocate_scratch_table_name(spark, "migration_log"))
    log.append(_log(spark, data_dir))
    return log


def next_batch_id(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the batch ID for the next dry or real run."""
    return audit.get_next_batch_id(_log(spark, data_dir))


def log_append(spark: SparkSession, data_dir: str) -> DataFrame:
    """Log invalid mapping rows as errors in a new dry-run batch and return the full log.

    ``execution_time`` is dropped to keep the result deterministic.
    """
    log = log_from_history(spark, data_dir)
    invalid = mapping.get_invalid_rows(read_dataset(spark, data_dir, "table_mapping"))
    log.record(assessment.build_rejection_outcomes(invalid), log.begin(dry_run=True))
    return log.rows().drop("execution_time")


def batch_report(
    spark: SparkSession, data_dir: str, batch_id: int | None = None
) -> DataFrame:
    """Return all log rows for a batch (default: the latest)."""
    return audit.get_batch_rows(_log(spark, data_dir), batch_id)


def ownership_worklist(
    spark: SparkSession,
    data_dir: str,
    owner: str = DEFAULT_OWNER,
    batch_id: int | None = None,
    worklist_table: str | None = None,
) -> DataFrame:
    """Write the targets needing an ownership change for a real-run batch (default: the latest)."""
    worklist = audit.get_ownership_changes(_log(spark, data_dir), owner, batch_id)
    return overwrite_table(
        worklist,
        worklist_table or allocate_scratch_table_name(spark, "ownership_worklist"),
    )


def batch_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize each batch's outcome, including batch ID collisions between runs."""
    return audit.summarize_batches(_log(spark, data_dir))


def retry_worklist(
    spark: SparkSession, data_dir: str, retry_table: str | None = None
) -> DataFrame:
    """Return the pending moves and write them as the mapping for a retry run."""
    inputs = read_datasets(spark, data_dir, "table_mapping", "migration_log")
    return planning.write_retry_mapping(
        *inputs, retry_table or allocate_scratch_table_name(spark, "retry")
    )


def migration_progress(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report daily migration progress for each target catalog."""
    return progress.compute_daily_progress(
        _read_valid_moves(spark, data_dir), _log(spark, data_dir)
    )


def error_signatures(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group failures by error message, ignoring names and numbers, to rank their causes."""
    return audit.group_failures_by_signature(_log(spark, data_dir))


def dry_run_accuracy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure how accurately dry runs predicted the outcomes of subsequent real runs."""
    return audit.score_dry_runs(_log(spark, data_dir))


def failure_spells(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each target's streaks of consecutive failures and whether they followed a success."""
    return audit.find_failure_streaks(_log(spark, data_dir))


def target_reconciliation(
    spark: SparkSession, data_dir: str, owner: str = DEFAULT_OWNER
) -> DataFrame:
    """Reconcile objects logged as migrated against the contents of the target catalogs."""
    log, targets = read_datasets(spark, data_dir, "migration_log", "target_objects")
    return progress.reconcile_targets(log, targets, owner)


def ready_views(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report which pending views have all dependencies migrated and can join the next batch."""
    references = view_text.extract_view_references(
        read_dataset(spark, data_dir, "view_defs")
    )
    return progress.check_view_readiness(
        _read_valid_moves(spark, data_dir), references, _log(spark, data_dir)
    )


def source_retirement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report which migrated source objects are safe to drop, without dropping them."""
    dataset_names = ("migration_log", "view_defs", "target_objects")
    log, view_defs, targets = read_datasets(spark, data_dir, *dataset_names)
    return progress.check_source_retirement(
        log, view_text.extract_dependencies(view_defs), targets
    )


def spot_check_sample(
    spark: SparkSession, data_dir: str, per_group: int = 10, seed: int = 0
) -> DataFrame:
    """Return a reproducible random sample of migrated objects, stratified by catalog and type."""
    return audit.sample_migrated(_log(spark, data_dir), per_group, seed)
