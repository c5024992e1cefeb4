"""Build and validate the source-to-target mapping, and assign a migration action to each row.

Mappings are edited by hand, so name parts are trimmed and lowercased before comparison. Type,
provider and location come from the catalog and are compared as is.
"""

from collections.abc import Sequence
from contextlib import ExitStack
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, expr, lit, lower, when

from tableferry.errors import InvalidMappingError
from tableferry.functions.locations import IN_PLACE_PREFIXES, starts_with_any
from tableferry.functions.names import (
    SOURCE_CATALOG,
    SOURCE_PARTS,
    TARGET_PARTS,
    clean_name,
    unique_name,
)
from tableferry.operators.skew import skew_aware_join
from tableferry.schemas import MAPPING

REGISTER = "REGISTER"
RECREATE = "RECREATE"
COPY = "COPY"
CONVERT = "CONVERT"
CREATE_VIEW = "CREATE_VIEW"
UNSUPPORTED = "UNSUPPORTED"
UNROUTED = "UNROUTED"

IN_PLACE_PHASE, COPY_PHASE, VIEW_PHASE = 1, 2, 3
PHASES = {
    UNROUTED: 0,
    REGISTER: IN_PLACE_PHASE,
    RECREATE: IN_PLACE_PHASE,
    COPY: COPY_PHASE,
    CONVERT: COPY_PHASE,
    UNSUPPORTED: COPY_PHASE,
    CREATE_VIEW: VIEW_PHASE,
}
ACTIONS_WITHOUT_TARGET = (UNSUPPORTED, UNROUTED)

RESERVED_TARGET = "RESERVED_TARGET"
SAME_CATALOG = "SAME_CATALOG"
MISSING_NAME = "MISSING_NAME"
DUPLICATE_TARGET = "DUPLICATE_TARGET"

# The provider of SerDe tables, which are re-created from their definition, and the providers of
# the managed tables that are copied by default.
SERDE_PROVIDER = "hive"
COPY_PROVIDERS = ("delta",)


@dataclass(frozen=True)
class Policy:
    """Rules that determine the migration action for a mapping row.

    Managed tables whose provider is in ``copy_providers`` (lowercase) are copied in their original
    format. Other managed tables are unsupported unless ``convert_others`` is set, in which case
    they are converted to Parquet.
    """

    in_place_prefixes: tuple[str, ...] = IN_PLACE_PREFIXES
    copy_providers: tuple[str, ...] = COPY_PROVIDERS
    convert_others: bool = False

    def on_lasting_storage(self) -> Column:
        return starts_with_any("table_location", self.in_place_prefixes)

    def stays_in_place(self) -> Column:
        return expr("table_type = 'EXTERNAL'") | self.on_lasting_storage()

    def needs_copy(self) -> Column:
        has_managed_location = expr(
            "table_type = 'MANAGED' AND table_location IS NOT NULL"
        )
        return has_managed_location & ~self.on_lasting_storage()

    def action(self) -> Column:
        in_place_action = expr(
            f"if(table_provider = '{SERDE_PROVIDER}', '{RECREATE}', '{REGISTER}')"
        )
        is_copyable = lower("table_provider").isin(*self.copy_providers)
        copy_action = when(is_copyable, COPY).otherwise(
            CONVERT if self.convert_others else UNSUPPORTED
        )
        return (
            when(is_view(), CREATE_VIEW)
            .when(self.stays_in_place(), in_place_action)
            .when(self.needs_copy(), copy_action)
            .otherwise(UNROUTED)
        )


def is_view() -> Column:
    return expr("table_type = 'VIEW'")


def phase() -> Column:
    """Return the migration phase in which a row's ``action`` runs."""
    cases = (
        f"WHEN '{action}' THEN {phase_number}"
        for action, phase_number in PHASES.items()
    )
    return expr(f"CASE action {' '.join(cases)} END AS phase")


def select_mapping_columns(df: DataFrame) -> DataFrame:
    """Select the nine mapping columns, cast to string. Raise if any is missing."""
    available_columns = {name.lower() for name in df.columns}
    missing_columns = [name for name in MAPPING.names if name not in available_columns]
    if missing_columns:
        raise InvalidMappingError(
            f"The mapping lacks the column(s): {', '.join(missing_columns)}"
        )
    return df.selectExpr(
        *(f"CAST({name} AS STRING) AS {name}" for name in MAPPING.names)
    )


def mapping_from_query(
    spark: SparkSession, query: str, **tables: DataFrame
) -> DataFrame:
    """Build a mapping from a SQL query that selects the objects in scope.

    Each DataFrame in ``tables`` is registered as a temporary view, which the query references with
    a ``{name}`` placeholder. Any other braces are left unchanged.
    """
    with ExitStack() as stack:
        for name, df in tables.items():
            view_name = unique_name(name)
            df.createTempView(view_name)
            stack.callback(spark.catalog.dropTempView, view_name)
            query = query.replace(f"{{{name}}}", view_name)
        return select_mapping_columns(spark.sql(query))


def build_same_name_mapping(inventory: DataFrame, target_catalog: str) -> DataFrame:
    """Map each inventory row to ``target_catalog``, keeping its database and table names."""
    return inventory.select(
        lit(SOURCE_CATALOG).alias("source_catalog"),
        col("db_name").alias("source_database"),
        col("table_name").alias("source_table"),
        lit(target_catalog).alias("target_catalog"),
        col("db_name").alias("target_database"),
        col("table_name").alias("target_table"),
        "table_type",
        "table_provider",
        "table_location",
    )


def row_validation_error() -> Column:
    """Return a mapping row's validation error, or null if it passes the row-level checks."""
    has_all_name_parts = " AND ".join(
        f"trim({part}) <> ''" for part in (*SOURCE_PARTS, *TARGET_PARTS)
    )
    return expr(f"""CASE
        WHEN lower(trim(target_catalog)) = '{SOURCE_CATALOG}' THEN '{RESERVED_TARGET}'
        WHEN lower(trim(target_catalog)) = lower(trim(source_catalog)) THEN '{SAME_CATALOG}'
        WHEN ({has_all_name_parts}) IS NOT TRUE THEN '{MISSING_NAME}'
    END""")


def _normalize_name_parts(parts: Sequence[str]) -> list[str]:
    return [f"lower(trim({part})) AS {part}" for part in parts]


def with_rejection_reason(mapping: DataFrame) -> DataFrame:
    """Add a ``reason`` column with each row's rejection reason, or null if the row is valid."""
    source_fields, target_fields = (
        ", ".join(_normalize_name_parts(parts))
        for parts in (SOURCE_PARTS, TARGET_PARTS)
    )
    checked_rows = select_mapping_columns(mapping).withColumns(
        {"fault": row_validation_error(), "target": expr(f"struct({target_fields})")}
    )
    # Compare sources by hash so that this remains a fixed-width hash aggregate.
    source_hash = f"xxhash64(struct({source_fields}))"
    duplicate_targets = (
        checked_rows.filter("fault IS NULL")
        .groupBy("target")
        .agg(expr(f"min({source_hash}) <> max({source_hash}) AS is_contested"))
        .filter("is_contested")
    )
    reason = f"coalesce(fault, if(is_contested, '{DUPLICATE_TARGET}', NULL)) AS reason"
    return skew_aware_join(checked_rows, duplicate_targets, "target").selectExpr(
        *MAPPING.names, reason
    )


def get_invalid_rows(mapping: DataFrame) -> DataFrame:
    return with_rejection_reason(mapping).filter("reason IS NOT NULL")


def get_valid_rows(mapping: DataFrame) -> DataFrame:
    return with_rejection_reason(mapping).filter("reason IS NULL").drop("reason")


def require_allowed_targets(
    mapping: DataFrame, validation_error: Column | None = None
) -> None:
    """Raise if any row targets the legacy catalog or its own source catalog.

    If the rows have already been validated, pass ``validation_error`` to use in place of
    :func:`row_validation_error`.
    """
    validation_error = (
        row_validation_error() if validation_error is None else validation_error
    )
    invalid_row = (
        mapping.select(*SOURCE_PARTS, "target_catalog", validation_error.alias("fault"))
        .filter(col("fault").isin(RESERVED_TARGET, SAME_CATALOG))
        .first()
    )
    if invalid_row:
        source_name = ".".join(str(invalid_row[part]) for part in SOURCE_PARTS)
        raise InvalidMappingError(
            f"{invalid_row.fault}: {source_name} may not move to catalog {invalid_row.target_catalog!r}"
        )


def filter_external_tables(mapping: DataFrame, policy: Policy = Policy()) -> DataFrame:
    """Return rows migrated in place: external tables and anything under an in-place prefix."""
    return select_mapping_columns(mapping).filter(policy.stays_in_place())


def filter_managed_tables(mapping: DataFrame, policy: Policy = Policy()) -> DataFrame:
    """Return managed tables whose data must be copied out of the legacy catalog's storage."""
    return select_mapping_columns(mapping).filter(policy.needs_copy())


def select_source_views(mapping: DataFrame) -> DataFrame:
    """Return the source name parts of the views in scope."""
    return select_mapping_columns(mapping).filter(is_view()).select(*SOURCE_PARTS)


def with_plan(mapping: DataFrame, policy: Policy = Policy()) -> DataFrame:
    """Add normalized ``source_name`` and ``target_name`` columns, plus ``action`` and ``phase``."""
    return mapping.withColumns(
        {
            "source_name": clean_name(*SOURCE_PARTS),
            "target_name": clean_name(*TARGET_PARTS),
            "action": policy.action(),
        }
    ).select("*", phase())


def to_moves(valid_rows: DataFrame, policy: Policy = Policy()) -> DataFrame:
    """Prepare valid mapping rows for downstream joins.

    The six name parts are normalized, ``source_name`` and ``target_name`` are fully qualified,
    ``object_name`` is the source's ``database.table``, and ``action`` is the migration action.
    """
    parts = (*SOURCE_PARTS, *TARGET_PARTS)
    return (
        valid_rows.selectExpr(
            *_normalize_name_parts(parts), f"* EXCEPT ({', '.join(parts)})"
        )
        .withColumn("action", policy.action())
        .selectExpr(
            "*",
            f"concat_ws('.', {', '.join(SOURCE_PARTS)}) AS source_name",
            f"concat_ws('.', {', '.join(TARGET_PARTS)}) AS target_name",
            "concat_ws('.', source_database, source_table) AS object_name",
        )
    )


def get_valid_moves(mapping: DataFrame, policy: Policy = Policy()) -> DataFrame:
    """Apply :func:`to_moves` to the valid rows. Duplicate rows are preserved."""
    return to_moves(get_valid_rows(mapping), policy)
