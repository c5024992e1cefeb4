"""Planning jobs that persist migration plans for review and later execution."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, when

from tableferry.operators.assessment import build_script_steps
from tableferry.operators.descriptions import OBJECT_KEYS
from tableferry.operators.inventory import build_last_known_inventory
from tableferry.operators.lineage import get_mapped_views
from tableferry.operators.mapping import (
    Policy,
    to_moves,
    mapping_from_query,
    require_allowed_targets,
    build_same_name_mapping,
    get_valid_moves,
    with_plan,
    with_rejection_reason,
)
from tableferry.operators.progress import get_pending_moves
from tableferry.schemas import MAPPING
from tableferry.sources.scratch import checkpoint_reliably
from tableferry.sources.tables import overwrite_table

UNKNOWN = "UNKNOWN"


def store_mapping(
    spark: SparkSession, query: str, mapping_table: str, **tables: DataFrame
) -> DataFrame:
    """Run the mapping query and persist the result so later steps use the same mapping."""
    return overwrite_table(mapping_from_query(spark, query, **tables), mapping_table)


def plan_from_scan(
    listing: DataFrame,
    describe_rows: DataFrame,
    target_catalog: str,
    database: str,
    policy: Policy = Policy(),
) -> DataFrame:
    """Plan the migration of all listed objects to one catalog and count actions per database.

    Writes the ``inventory``, ``mapping`` and ``plan`` tables to ``database``. Objects with no
    complete DESCRIBE result get the action ``UNKNOWN``.
    """
    join_keys = ["source_database", "source_table"]
    inventory = overwrite_table(
        build_last_known_inventory(listing, describe_rows), f"{database}.inventory"
    )
    mapping = overwrite_table(
        build_same_name_mapping(inventory, target_catalog), f"{database}.mapping"
    )
    require_allowed_targets(mapping)

    scan_errors = (
        inventory.filter("error <> ''")
        .select(*OBJECT_KEYS, "error")
        .toDF(*join_keys, "error")
    )
    action = when(col("error").isNull(), col("action")).otherwise(UNKNOWN)
    plan = (
        with_plan(mapping, policy)
        .join(scan_errors, join_keys, "left")
        .select(
            *MAPPING.names,
            "source_name",
            "target_name",
            action.alias("action"),
            "phase",
        )
    )
    share = col("objects") / F.sum("objects").over(Window.partitionBy("db_name"))
    return (
        overwrite_table(plan, f"{database}.plan")
        .groupBy(col("source_database").alias("db_name"), "action")
        .agg(count("*").alias("objects"))
        .withColumn("share", share)
    )


def write_script(
    mapping: DataFrame,
    listing: DataFrame,
    table_defs: DataFrame,
    view_defs: DataFrame,
    script_table: str,
    quarantine_table: str,
    policy: Policy = Policy(),
) -> DataFrame:
    """Write the validated work list, partitioned by phase and level. Quarantine invalid rows."""
    validated = checkpoint_reliably(with_rejection_reason(mapping))
    overwrite_table(validated.filter(col("reason").isNotNull()), quarantine_table)
    moves = to_moves(validated.filter(col("reason").isNull()), policy)
    steps = build_script_steps(
        moves, get_mapped_views(validated), listing, table_defs, view_defs
    )
    return overwrite_table(steps, script_table, ["phase", "level"]).select(
        *steps.columns
    )


def write_retry_mapping(
    mapping: DataFrame, log: DataFrame, retry_table: str, policy: Policy = Policy()
) -> DataFrame:
    """Write pending moves as the next run's mapping and return the reason each is pending."""
    pending_moves = checkpoint_reliably(
        get_pending_moves(get_valid_moves(mapping, policy), log)
    )
    overwrite_table(pending_moves.select(*MAPPING.names), retry_table)
    return pending_moves.select(
        "source_name", "target_name", "action", "reason", "attempts", "last_attempt"
    ).distinct()
