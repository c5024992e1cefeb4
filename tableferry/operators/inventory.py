"""Build an inventory from a catalog's listing and DESCRIBE output, and report on it."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    count_distinct,
    count_if,
    expr,
    lit,
    lower,
    replace,
    struct,
    when,
    zeroifnull,
)

from tableferry.functions.locations import storage_scheme, strip_trailing_slashes
from tableferry.functions.names import SOURCE_CATALOG, clean_name, dotted
from tableferry.functions.values import or_empty
from tableferry.operators.descriptions import (
    CALL_KEYS,
    IS_MARKER,
    OBJECT_KEYS,
    STORAGE_DETAILS,
    build_call_timeline,
    get_complete_calls,
    get_latest_details,
    get_latest_calls,
    get_listed_objects,
    extract_details,
    size_in_bytes,
    summarize_calls,
)
from tableferry.operators.skew import max_before, min_after

NOT_DESCRIBED = "not described"
ROLLUP_LABEL = "(all)"

_INVENTORY_DETAILS = ("reported_database", "reported_table", *STORAGE_DETAILS)


def _get_all_calls(lines: DataFrame) -> DataFrame:
    return extract_details(
        summarize_calls(lines, _INVENTORY_DETAILS), _INVENTORY_DETAILS
    )


def _inventory_columns(full_name: Column) -> list[Column]:
    """Return a call's inventory columns. Failed calls keep only the full name and escaped error."""
    is_failed = col("error").isNotNull()
    return [
        when(is_failed, "").otherwise(col("reported_database")).alias("db_name"),
        when(is_failed, full_name).otherwise(col("reported_table")).alias("table_name"),
        *(
            when(is_failed, "").otherwise(col(name)).alias(name)
            for name in STORAGE_DETAILS
        ),
        coalesce(replace("error", lit("'"), lit("\\'")), lit("")).alias("error"),
    ]


def pivot_calls(lines: DataFrame, catalog: str = SOURCE_CATALOG) -> DataFrame:
    """Return one inventory row per DESCRIBE call, including failed and truncated calls."""
    full_name = dotted(lit(catalog), *OBJECT_KEYS)
    return _get_all_calls(lines).select(
        full_name.alias("full_name"), "described_at", *_inventory_columns(full_name)
    )


def build_scan_inventory(
    listing: DataFrame, lines: DataFrame, catalog: str = SOURCE_CATALOG
) -> DataFrame:
    """Return one inventory row per listed object from its latest call, even if that call failed."""
    error = when(col("described_at").isNull(), NOT_DESCRIBED).otherwise(col("error"))
    return (
        get_listed_objects(listing)
        .join(get_latest_calls(_get_all_calls(lines)), list(OBJECT_KEYS), "left")
        .withColumn("error", error)
        .select(*_inventory_columns(dotted(lit(catalog), *OBJECT_KEYS)))
    )


def build_last_known_inventory(listing: DataFrame, lines: DataFrame) -> DataFrame:
    """Return one inventory row per listed object, using its listed name and latest complete call."""
    error = when(col("described_at").isNull(), NOT_DESCRIBED).otherwise("")
    return (
        get_listed_objects(listing)
        .join(get_latest_details(lines), list(OBJECT_KEYS), "left")
        .select(*OBJECT_KEYS, *map(or_empty, STORAGE_DETAILS), error.alias("error"))
    )


def deduplicate_inventory(inventory: DataFrame) -> DataFrame:
    """Deduplicate an appended inventory to one row per object.

    Rows with an error or no database name are dropped. Conflicts resolve to the maximum of the
    storage details struct.
    """
    return (
        inventory.filter((col("error") == "") & (col("db_name") != ""))
        .groupBy(*OBJECT_KEYS)
        .agg(F.max(struct(*STORAGE_DETAILS)).alias("details"))
        .select(*OBJECT_KEYS, "details.*")
    )


def merge_scan(
    existing_inventory: DataFrame, listing: DataFrame, lines: DataFrame
) -> DataFrame:
    """Upsert a scan into an inventory with one row per object; ``change`` holds the change type."""
    details = struct(*STORAGE_DETAILS)
    latest_details = get_latest_details(lines).select(
        *OBJECT_KEYS, details.alias("new")
    )
    scanned = get_listed_objects(listing).withColumn("is_listed", lit(True))
    scanned = scanned.join(latest_details, list(OBJECT_KEYS), "left")
    old, new = col("old"), col("new")
    change_type = (
        when(new.isNull(), when(col("is_listed"), "STALE").otherwise("DROPPED"))
        .when(old.isNull(), "INSERTED")
        .when(old == new, "UNCHANGED")
        .otherwise("UPDATED")
    )
    return (
        existing_inventory.select(*OBJECT_KEYS, details.alias("old"))
        .join(scanned, list(OBJECT_KEYS), "full")
        .withColumn("kept", coalesce(new, old))
        .filter(col("kept").isNotNull())
        .select(*OBJECT_KEYS, "kept.*", change_type.alias("change"))
    )


def compute_validity_periods(lines: DataFrame) -> DataFrame:
    """Return one row per run of consecutive complete calls with equal type, provider and location."""
    described_at = col("described_at")
    timeline = build_call_timeline(lines)
    details = struct("table_type", "table_provider", "table_location").alias("details")
    calls = get_complete_calls(lines).select(*CALL_KEYS, details)
    call_history = timeline.with_running(
        calls, previous=max_before(struct(described_at, "details"))
    )
    changed_at = when(~col("details").eqNullSafe(col("previous.details")), described_at)
    call_history = call_history.select(
        *CALL_KEYS, "details", changed_at.alias("changed_at")
    )
    calls_with_bounds = timeline.with_running(
        call_history,
        last_change=max_before(col("changed_at")),
        valid_to=min_after(col("changed_at")),
    )
    valid_from = coalesce("changed_at", "last_change").alias("valid_from")
    return (
        calls_with_bounds.groupBy(*OBJECT_KEYS, valid_from, "valid_to", "details")
        .agg(count("*").alias("calls"))
        .select(*OBJECT_KEYS, "valid_from", "valid_to", "details.*", "calls")
    )


def get_scan_states(listing: DataFrame, lines: DataFrame) -> DataFrame:
    """Return each listed object's ``state`` after its latest call, and whether any call failed."""
    latest_timestamps = lines.groupBy(*OBJECT_KEYS).agg(
        expr("max(described_at) AS last_call"),
        expr("max(described_at) FILTER (WHERE error <> '') AS last_failure"),
        expr(f"max(described_at) FILTER (WHERE {IS_MARKER}) AS last_marker"),
    )
    state = """CASE
        WHEN last_call IS NULL THEN 'undescribed'
        WHEN last_call = last_failure THEN 'failed'
        WHEN last_call = last_marker THEN 'complete'
        ELSE 'cut_short'
    END"""
    return (
        get_listed_objects(listing)
        .join(latest_timestamps, list(OBJECT_KEYS), "left")
        .selectExpr(
            *OBJECT_KEYS, f"{state} AS state", "last_failure IS NOT NULL AS has_failed"
        )
    )


def summarize_coverage_by_database(states: DataFrame) -> DataFrame:
    """Count objects by state for each database, given the output of :func:`get_scan_states`."""
    state = col("state")
    return states.groupBy("db_name").agg(
        count("*").alias("listed"),
        *(
            count_if(state == name).alias(name)
            for name in ("complete", "failed", "cut_short", "undescribed")
        ),
        count_if((state == "complete") & col("has_failed")).alias("recovered"),
    )


def profile_inventory(lines: DataFrame) -> DataFrame:
    """Aggregate object counts and bytes by type, provider and storage scheme, with all subtotals."""
    dimensions = ("table_type", "table_provider", "storage")
    size = size_in_bytes().cast("decimal(28,0)")
    # Pre-aggregate by database so that the cube does not have to expand every object's row.
    database_totals = (
        get_latest_details(lines, (*STORAGE_DETAILS, "statistics"))
        .groupBy(
            "db_name",
            "table_type",
            lower("table_provider").alias("table_provider"),
            storage_scheme(col("table_location")).alias("storage"),
        )
        .agg(
            count("*").alias("objects"),
            count(size).alias("sized"),
            F.sum(size).alias("size"),
        )
    )
    return (
        database_totals.cube(*dimensions)
        .agg(
            F.sum("objects").alias("objects"),
            count_distinct("db_name").alias("database_count"),
            F.sum("sized").alias("sized_objects"),
            zeroifnull(F.sum("size")).alias("total_bytes"),
        )
        .fillna(ROLLUP_LABEL, subset=dimensions)
    )


def compare_with_mapping(
    mapping: DataFrame, listing: DataFrame, lines: DataFrame
) -> DataFrame:
    """Reconcile the mapping with a scan, returning one ``finding`` per mapped or listed object."""
    drift_checks = {
        "TYPE_DIFFERS": or_empty("table_type"),
        "PROVIDER_DIFFERS": lower(or_empty("table_provider")),
        "LOCATION_DIFFERS": strip_trailing_slashes(or_empty("table_location")),
    }
    # A group has a row that differs from a value if and only if its min or max differs from it.
    mapped = (
        mapping.groupBy(
            clean_name("source_database").alias("db_name"),
            clean_name("source_table").alias("table_name"),
        )
        .agg(
            count("*").alias("mapping_rows"),
            array(*map(F.min, drift_checks.values())).alias("least"),
            array(*map(F.max, drift_checks.values())).alias("greatest"),
        )
        .dropna(subset=OBJECT_KEYS)
    )
    latest_details = get_latest_details(lines).select(
        *OBJECT_KEYS, array(*drift_checks.values()).alias("actual")
    )
    scanned = get_listed_objects(listing).withColumn("is_listed", lit(True))
    scanned = scanned.join(latest_details, list(OBJECT_KEYS), "left")

    finding = (
        when(col("mapping_rows").isNull(), "UNMAPPED")
        .when(col("is_listed").isNull(), "GONE")
        .when(col("actual").isNull(), "UNVERIFIED")
    )
    for index, name in enumerate(drift_checks):
        min_value, max_value, actual = (
            col(column)[index] for column in ("least", "greatest", "actual")
        )
        finding = finding.when((min_value != actual) | (max_value != actual), name)
    return mapped.join(scanned, list(OBJECT_KEYS), "full").select(
        *OBJECT_KEYS,
        finding.otherwise("OK").alias("finding"),
        zeroifnull("mapping_rows").alias("mapping_rows"),
    )
