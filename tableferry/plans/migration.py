"""Run a migration: validate the mapping, assess or migrate every object, and log each outcome."""

from dataclasses import dataclass
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, count, lit, when

from tableferry.functions.names import (
    SOURCE_CATALOG,
    SOURCE_PARTS,
    TARGET_PARTS,
    clean_name,
    dotted,
)
from tableferry.operators.assessment import assess_in_place, build_rejection_outcomes
from tableferry.operators.audit import get_ownership_changes, require_owner
from tableferry.operators.descriptions import OBJECT_KEYS, get_latest_details
from tableferry.operators.mapping import (
    COPY,
    RESERVED_TARGET,
    VIEW_PHASE,
    Policy,
    select_mapping_columns,
    to_moves,
    require_allowed_targets,
    with_rejection_reason,
)
from tableferry.plans.work_list import (
    prepare_steps,
    exclude_successful_steps,
    execute_work_list,
)
from tableferry.schemas import TARGET_OBJECTS
from tableferry.sources.catalog_reader import describe_in_bulk, list_objects
from tableferry.sources.catalogs import Catalogs
from tableferry.sources.migration_log import MigrationLog
from tableferry.sources.scratch import checkpoint_reliably, checkpointed_with
from tableferry.sources.statements import create_local_dataframe
from tableferry.sources.tables import DEFAULT_FORMAT, overwrite_table
from tableferry.threads import DEFAULT_WORKERS


@dataclass(frozen=True)
class CatalogSnapshot:
    """The source object listing and the target objects that a dry run is evaluated against."""

    listing: DataFrame
    target_objects: DataFrame


def is_dry_run(flag: bool | str) -> bool:
    """Return True unless the flag is false (case-insensitive), so a typo results in a dry run."""
    return str(flag).lower() != "false"


def migrate(
    mapping: DataFrame,
    *,
    owner: str,
    log_table: str,
    log_format: str = DEFAULT_FORMAT,
    dry_run: bool | str = True,
    catalogs: Catalogs | None = None,
    policy: Policy = Policy(),
    quarantine_table: str | None = None,
    worklist_table: str | None = None,
    snapshot: CatalogSnapshot | None = None,
    resume: bool = False,
    last_phase: int = VIEW_PHASE,
    workers: int = DEFAULT_WORKERS,
) -> DataFrame:
    """Run one batch of a migration and return its log rows.

    A dry run assesses the in-place tables without modifying any target. A real run registers those
    tables, then copies managed tables, then creates views in dependency order. A failed object is
    logged and the run continues. A blank owner, a forbidden target catalog or a circular view
    dependency aborts the run before any target or log row is written.

    Args:
        mapping: Rows with the nine mapping columns.
        owner: The principal that should own the targets.
        log_table: The migration log, created if absent and compacted after a real run.
        log_format: The format of a new log table. An existing table keeps its format.
        dry_run: The run is real only if this is ``False`` or ``"false"`` (case-insensitive).
        catalogs: Resolves the names in the mapping. Defaults to the session's catalogs.
        policy: Which locations stay in place, and which formats are copied or converted.
        quarantine_table: If given, invalid mapping rows are written here with their reason and the
            run continues. Otherwise those that do not abort the run are logged as errors.
        worklist_table: If given, the batch's targets are written here with their new owner.
        snapshot: The catalog state to use for a dry run. Defaults to reading the live catalogs.
        resume: Skip objects already logged as successful in a real run.
        last_phase: Stop after this phase: 1 in place, 2 copies, 3 views.
        workers: The number of objects to migrate concurrently.
    """
    spark = mapping.sparkSession
    require_owner(owner)
    catalogs = catalogs or Catalogs.of_session(spark)
    valid_rows, invalid_rows = _validate_mapping(mapping, catalogs, quarantine_table)
    moves = to_moves(valid_rows, policy)
    steps = None if is_dry_run(dry_run) else prepare_steps(catalogs, moves)

    log = MigrationLog(spark, log_table, log_format)
    batch = log.begin(is_dry_run(dry_run))
    if invalid_rows is not None:
        log.record(build_rejection_outcomes(invalid_rows), batch)
    if batch.dry_run:
        catalog_state = snapshot or take_snapshot(catalogs, moves)
        log.record(
            assess_in_place(
                moves, catalog_state.listing, catalog_state.target_objects, policy
            ),
            batch,
        )
    else:
        steps = exclude_successful_steps(steps, log.rows()) if resume else steps
        execute_work_list(
            catalogs, steps.filter(col("phase") <= last_phase), log, batch, workers
        )
        log.compact()

    if worklist_table:
        overwrite_table(
            get_ownership_changes(log.rows(), owner, batch.batch_id), worklist_table
        )
    return log.rows(batch)


def _validate_mapping(
    mapping: DataFrame, catalogs: Catalogs, quarantine_table: str | None
) -> tuple[DataFrame, DataFrame | None]:
    """Return the valid mapping rows and the invalid rows to log (``None`` if none need logging)."""
    targets_source_catalog = clean_name("target_catalog").isin(
        catalogs.other_names(SOURCE_CATALOG)
    )
    reason = when(targets_source_catalog, RESERVED_TARGET).otherwise(col("reason"))
    # Checkpoint the mapping first so that validation and migration use the same rows.
    validated = with_rejection_reason(
        checkpoint_reliably(select_mapping_columns(mapping))
    ).withColumn("reason", reason)
    validated, metrics = checkpointed_with(validated, invalid=count("reason"))
    valid_rows = validated.filter("reason IS NULL").drop("reason")
    invalid_rows = validated.filter("reason IS NOT NULL")
    if quarantine_table:
        overwrite_table(invalid_rows, quarantine_table)
    elif metrics["invalid"]:
        require_allowed_targets(invalid_rows, col("reason"))
        return valid_rows, invalid_rows
    return valid_rows, None


def take_snapshot(catalogs: Catalogs, moves: DataFrame) -> CatalogSnapshot:
    """Read the live catalog metadata needed for a dry run of the moves."""

    def read_target_objects(catalog: str) -> DataFrame:
        describe_rows = describe_in_bulk(
            catalogs, list_objects(catalogs, catalog), catalog
        )
        target_name = dotted(lit(catalog), *OBJECT_KEYS).alias("target_name")
        return get_latest_details(describe_rows, ["table_type"]).select(
            target_name, "table_type"
        )

    catalog_names = (
        row[0] for row in moves.select("target_catalog").distinct().toLocalIterator()
    )
    empty_df = create_local_dataframe(catalogs.spark, [], TARGET_OBJECTS).select(
        "target_name", "table_type"
    )
    target_objects = reduce(
        DataFrame.union, map(read_target_objects, catalog_names), empty_df
    )
    return CatalogSnapshot(list_objects(catalogs), target_objects)


def copy_database(
    catalogs: Catalogs,
    source: tuple[str, str],
    target: tuple[str, str],
    log_table: str,
    workers: int = DEFAULT_WORKERS,
) -> DataFrame:
    """Copy every table from one ``(catalog, database)`` to another and return the log rows.

    Each becomes a managed table in its original format, regardless of schema. Views are skipped.
    """
    listing = list_objects(catalogs, source[0], databases=[source[1]])
    tables = get_latest_details(describe_in_bulk(catalogs, listing, source[0]))
    namespace_columns = dict(
        zip((*SOURCE_PARTS[:2], *TARGET_PARTS[:2]), map(lit, (*source, *target)))
    )
    mapping = tables.filter(col("table_type") != "VIEW").withColumns(
        {
            **namespace_columns,
            "source_table": col("table_name"),
            "target_table": col("table_name"),
        }
    )
    moves = to_moves(select_mapping_columns(mapping)).withColumn("action", lit(COPY))
    return run_steps(catalogs, prepare_steps(catalogs, moves), log_table, workers)


def run_steps(
    catalogs: Catalogs, steps: DataFrame, log_table: str, workers: int = DEFAULT_WORKERS
) -> DataFrame:
    """Execute a prepared work list as one batch (never a dry run) and return its log rows."""
    log = MigrationLog(catalogs.spark, log_table)
    batch = log.begin(dry_run=False)
    execute_work_list(catalogs, steps, log, batch, workers)
    return log.rows(batch)
