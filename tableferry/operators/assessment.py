"""Predict the result of a real run from catalog snapshots, without accessing the catalogs."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, concat, concat_ws, create_map, lit, when

from tableferry.functions.log_rows import DRY_RUN_PASSED, ERROR, NOT_ASSESSED
from tableferry.functions.names import SOURCE_PARTS, TARGET_PARTS, CatalogAddress
from tableferry.functions.table_text import rename_table_in_ddl
from tableferry.functions.values import or_empty
from tableferry.operators.definitions import (
    render_view_templates,
    resolve_object_targets,
)
from tableferry.operators.descriptions import get_listed_objects
from tableferry.operators.lineage import compute_view_levels
from tableferry.operators.mapping import (
    CREATE_VIEW,
    RECREATE,
    REGISTER,
    SERDE_PROVIDER,
    UNROUTED,
    UNSUPPORTED,
    Policy,
    phase,
)
from tableferry.operators.skew import skew_aware_join
from tableferry.operators.view_text import (
    extract_template_dependencies,
    build_view_templates,
)
from tableferry.schemas import OUTCOMES
from tableferry.sources.scratch import checkpoint_reliably
from tableferry.threads import run_concurrently

SOURCE_MISSING = "SOURCE_MISSING"
NO_LOCATION = "NO_LOCATION"
TARGET_CONFLICT = "TARGET_CONFLICT"

_EXPLANATIONS = {
    NOT_ASSESSED: "A SerDe table is re-created from its definition, which a dry run cannot try",
    SOURCE_MISSING: "The source catalog does not list this object",
    NO_LOCATION: "The mapping gives no location to register",
    TARGET_CONFLICT: "The target exists and is not an external table",
    DRY_RUN_PASSED: "The table can be registered over its files",
}


def _build_instruction(action: Column) -> Column:
    return concat_ws(
        " ", action, lit("TABLE"), "target_name", lit("FROM"), "source_name"
    )


def _with_is_listed(moves: DataFrame, listing: DataFrame) -> DataFrame:
    join_keys = ["source_database", "source_table"]
    listed = (
        get_listed_objects(listing).toDF(*join_keys).withColumn("is_listed", lit(True))
    )
    return skew_aware_join(moves, listed, join_keys)


def build_rejection_outcomes(invalid_rows: DataFrame) -> DataFrame:
    """Build an error outcome for each mapping row with a ``reason``, keeping names as entered."""
    outcome_columns = {
        "source_table": concat_ws(".", *SOURCE_PARTS),
        "target_table": concat_ws(".", *TARGET_PARTS),
        "command": lit(""),
        "status": lit(ERROR),
        "description": concat(lit("Invalid mapping row: "), "reason"),
    }
    return invalid_rows.withColumns(outcome_columns).select(*OUTCOMES.names)


def assess_in_place(
    moves: DataFrame,
    listing: DataFrame,
    target_objects: DataFrame,
    policy: Policy = Policy(),
) -> DataFrame:
    """Return one outcome per in-place move, indicating whether the table can be registered."""
    existing = target_objects.select(
        "target_name", col("table_type").alias("existing_type")
    )
    in_place = _with_is_listed(moves.filter(policy.stays_in_place()), listing)
    joined = skew_aware_join(in_place, existing, "target_name")
    status = (
        when(col("table_provider") == SERDE_PROVIDER, NOT_ASSESSED)
        .when(col("is_listed").isNull(), SOURCE_MISSING)
        .when(or_empty("table_location") == "", NO_LOCATION)
        .when(col("existing_type") != "EXTERNAL", TARGET_CONFLICT)
        .otherwise(DRY_RUN_PASSED)
    )
    explanations = create_map(
        *(lit(text) for entry in _EXPLANATIONS.items() for text in entry)
    )
    command = when(col("status") == NOT_ASSESSED, "").otherwise(
        _build_instruction(lit(REGISTER))
    )
    outcome_columns = {
        "source_table": col("source_name"),
        "target_table": col("target_name"),
        "command": command,
        "description": explanations[col("status")],
    }
    return (
        joined.withColumn("status", status)
        .withColumns(outcome_columns)
        .select(*OUTCOMES.names)
    )


def build_script_steps(
    moves: DataFrame,
    views: DataFrame,
    listing: DataFrame,
    table_defs: DataFrame,
    view_defs: DataFrame,
) -> DataFrame:
    """Build one step per distinct move, with its ``phase``, ``level``, ``state`` and ``command``.

    ``views`` contains all mapped views, valid or not. Running the ``READY`` steps ordered by phase
    and level guarantees that each view comes after the mapped objects it depends on.
    """
    action = col("action")
    step_columns = ["source_name", "target_name", "action"]
    distinct_moves = moves.select(
        *step_columns, "object_name", "source_database", "source_table"
    ).distinct()
    mapped_view_defs = view_defs.join(views, "view_name", "left_semi")
    steps, targets, templates = run_concurrently(
        moves.sparkSession,
        lambda: checkpoint_reliably(
            _with_is_listed(distinct_moves.filter(action != UNROUTED), listing)
        ),
        lambda: resolve_object_targets(moves),
        lambda: checkpoint_reliably(
            build_view_templates(mapped_view_defs, CatalogAddress())
        ),
    )
    commands, levels = run_concurrently(
        moves.sparkSession,
        lambda: checkpoint_reliably(render_view_templates(templates, targets)),
        lambda: compute_view_levels(views, extract_template_dependencies(templates)),
    )

    target_ddl = rename_table_in_ddl(col("ddl"), col("target_name"))
    recreate_steps = skew_aware_join(
        steps.filter(action == RECREATE), table_defs, "source_name"
    )
    table_steps = (
        steps.filter(~action.isin(RECREATE, CREATE_VIEW))
        .withColumn("command", _build_instruction(action))
        .unionByName(recreate_steps.withColumn("command", target_ddl).drop("ddl"))
        .withColumn("level", lit(0))
    )
    view_steps = (
        commands.join(levels, "view_name", "left")
        .withColumnRenamed("view_name", "object_name")
        .join(steps.filter(action == CREATE_VIEW), ["object_name", "target_name"])
    )

    state = (
        when(action == UNSUPPORTED, UNSUPPORTED)
        .when(col("is_listed").isNull(), SOURCE_MISSING)
        .when(col("command").isNull(), "NO_DEFINITION")
        .when(col("level").isNull(), "CYCLE")
        .otherwise("READY")
    )
    return table_steps.unionByName(view_steps).select(
        *step_columns,
        phase(),
        "level",
        state.alias("state"),
        when(state == "READY", col("command")).alias("command"),
    )
