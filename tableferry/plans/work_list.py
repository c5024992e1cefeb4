"""Build the work list for a real run from the live catalog and execute it."""

from functools import partial

from pyspark.sql import DataFrame, Row
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_set,
    count_if,
    expr,
    lit,
    struct,
)

from tableferry.functions.log_rows import is_failure, is_real_run_success
from tableferry.functions.names import SOURCE_CATALOG
from tableferry.operators.definitions import (
    render_view_templates,
    resolve_object_targets,
)
from tableferry.operators.lineage import require_topological_order
from tableferry.operators.mapping import CREATE_VIEW, UNROUTED, VIEW_PHASE, phase
from tableferry.operators.skew import skew_aware_join
from tableferry.operators.view_text import (
    qualify_tables,
    extract_template_dependencies,
    build_view_templates,
)
from tableferry.plans.attempt import StepAttempt
from tableferry.schemas import OUTCOMES
from tableferry.sources.catalog_reader import fetch_definitions
from tableferry.sources.catalogs import Catalogs
from tableferry.sources.migration_log import Batch, MigrationLog
from tableferry.sources.scratch import checkpoint_reliably, checkpointed_with
from tableferry.sources.statements import write_in_chunks
from tableferry.threads import parallel_map_unordered, run_concurrently


def prepare_steps(catalogs: Catalogs, moves: DataFrame) -> DataFrame:
    """Build the work list for ``moves``: one step per target, with its ``phase`` and ``level``.

    View definitions are fetched, topologically sorted and rewritten up front so that cycles are
    detected before any writes. A view mapped to multiple targets keeps only one.
    """
    action = col("action")
    detail_cols = (name for name in moves.columns if name != "target_name")
    steps, metrics = checkpointed_with(
        moves.filter(action != UNROUTED)
        .groupBy("target_name")
        .agg(F.min(struct(phase(), *detail_cols)).alias("step"))
        .select("target_name", "step.*"),
        views=count_if(action == CREATE_VIEW),
    )
    table_steps = steps.filter(action != CREATE_VIEW).withColumn("level", lit(0))
    if not metrics["views"]:
        return table_steps
    commands = _build_view_commands(catalogs, resolve_object_targets(moves))
    view_steps = steps.filter(action == CREATE_VIEW).join(
        commands, ["object_name", "target_name"]
    )
    return checkpoint_reliably(
        table_steps.unionByName(view_steps, allowMissingColumns=True)
    )


def _get_target_dependencies(edges: DataFrame, targets: DataFrame) -> DataFrame:
    """Return each view's upstream targets (``reads``) and one not being created (``unmade``)."""
    view_catalogs = targets.selectExpr(
        "object_name AS view_name", "target.target_catalog AS catalog"
    )
    dependency_targets = targets.selectExpr(
        "object_name AS dependency", "target.target_name", "gets_target"
    )
    # Group size is bounded by the number of names referenced in a single statement.
    return (
        skew_aware_join(edges, dependency_targets, "dependency")
        .join(view_catalogs, "view_name")
        .groupBy("view_name")
        .agg(
            expr(
                "collect_set(coalesce(target_name, catalog || '.' || dependency)) AS reads"
            ),
            expr("min(target_name) FILTER (WHERE NOT gets_target) AS unmade"),
        )
    )


def _build_view_commands(catalogs: Catalogs, targets: DataFrame) -> DataFrame:
    """Return each view's ``command``, ``level`` and ``reads``, or its DDL fetch ``error``."""
    views = targets.filter("is_view").selectExpr("object_name", "false AS is_serde")
    view_defs = fetch_definitions(catalogs, views).withColumnRenamed(
        "object_name", "view_name"
    )
    source = catalogs.address(SOURCE_CATALOG)
    templates = checkpoint_reliably(
        build_view_templates(checkpoint_reliably(qualify_tables(view_defs)), source)
    )
    edges = extract_template_dependencies(templates)
    commands, levels, dependencies = run_concurrently(
        catalogs.spark,
        lambda: checkpoint_reliably(
            render_view_templates(templates, targets, catalogs.spell)
        ),
        lambda: require_topological_order(view_defs, edges),
        lambda: checkpoint_reliably(_get_target_dependencies(edges, targets)),
    )
    return (
        commands.join(levels, "view_name")
        .join(view_defs.select("view_name", "error"), "view_name")
        .join(dependencies, "view_name", "left")
        .withColumnRenamed("view_name", "object_name")
    )


def exclude_successful_steps(steps: DataFrame, log: DataFrame) -> DataFrame:
    """Return the steps that have no successful real run in the log."""
    succeeded = log.filter(is_real_run_success()).selectExpr(
        "lower(source_table) AS source_name", "lower(target_table) AS target_name"
    )
    return checkpoint_reliably(
        steps.join(succeeded.distinct(), succeeded.columns, "left_anti")
    )


def _with_failed_dependencies(views: DataFrame, log_rows: DataFrame) -> DataFrame:
    """Fill each view's null ``unmade`` with an upstream target whose step failed, if any."""
    failed = log_rows.filter(is_failure()).selectExpr("lower(target_table) AS failed")
    dependencies = views.selectExpr("target_name", "explode(reads) AS failed")
    first_failed = F.min("failed").alias("failed")
    blocked = (
        dependencies.join(failed, "failed", "left_semi")
        .groupBy("target_name")
        .agg(first_failed)
    )
    missing_dependency = coalesce("unmade", "failed")
    return views.join(blocked, "target_name", "left").withColumn(
        "unmade", missing_dependency
    )


def execute_work_list(
    catalogs: Catalogs, steps: DataFrame, log: MigrationLog, batch: Batch, workers: int
) -> None:
    """Run every step and log its outcome, fetching steps to the driver one partition at a time.

    Steps within a level run concurrently, and each level is fully logged before the next starts.
    A view therefore fails if any upstream step failed, even if an object with that step's target
    name already exists.
    """
    spark = catalogs.spark
    stages, target_catalogs = steps.agg(
        collect_set(struct("phase", "level")), collect_set("target_catalog")
    ).first()

    def run_step(step: Row) -> dict:
        return StepAttempt(catalogs, step, target_catalogs).run()

    for stage in sorted(stages):
        stage_steps = steps.filter(
            (col("phase") == stage.phase) & (col("level") == stage.level)
        )
        if stage.phase == VIEW_PHASE:
            stage_steps = _with_failed_dependencies(stage_steps, log.rows(batch))
        sorted_steps = stage_steps.sortWithinPartitions("target_name").toLocalIterator()
        outcomes = parallel_map_unordered(spark, sorted_steps, run_step, workers)
        write_in_chunks(spark, outcomes, OUTCOMES, partial(log.record, batch=batch))
