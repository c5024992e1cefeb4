"""Column metadata from DESCRIBE output: current schemas, schema changes and data type usage."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    explode,
    expr,
    lower,
    struct,
    substring_index,
    theta_sketch_agg,
    theta_sketch_estimate,
    when,
    xxhash64,
)

from tableferry.functions.values import or_empty
from tableferry.operators.descriptions import (
    CALL_KEYS,
    IS_MARKER,
    OBJECT_KEYS,
    PARTITIONS_MARKER,
    build_call_timeline,
    first_matching_ordinal,
    get_latest_calls,
)
from tableferry.operators.skew import (
    Timeline,
    count_before,
    max_before,
    min_after,
    skew_aware_join,
)

WIDEST_PACKED_TABLE = 50_000

_COLUMN_LINE_FIELDS = ("ordinal", "col_name", "data_type", "col_comment")
# Matches a line that ends the column list.
_IS_SECTION_BREAK = "(col_name IS NULL OR col_name = '' OR startswith(col_name, '#'))"
_SKETCH_BITS = 12


def _find_section_layouts(lines: DataFrame) -> DataFrame:
    """Find where each call's sections start. Calls with only column lines are omitted."""
    return (
        lines.filter(f"{_IS_SECTION_BREAK} OR error <> ''")
        .groupBy(*CALL_KEYS)
        .agg(
            first_matching_ordinal(_IS_SECTION_BREAK, "break_at"),
            first_matching_ordinal(
                f"col_name = '{PARTITIONS_MARKER}'", "partitions_at"
            ),
            first_matching_ordinal(IS_MARKER, "marker_at"),
            first_matching_ordinal("error <> ''", "error_at"),
        )
    )


def _find_complete_layouts(lines: DataFrame) -> DataFrame:
    return (
        _find_section_layouts(lines)
        .filter("marker_at IS NOT NULL AND error_at IS NULL")
        .drop("error_at")
    )


def _filter_named_lines(lines: DataFrame) -> DataFrame:
    """Drop headings, blank lines and errors, which can be filtered out before the join to calls."""
    return lines.filter(f"NOT {_IS_SECTION_BREAK}").select(
        *CALL_KEYS, *_COLUMN_LINE_FIELDS
    )


def _get_latest_column_lines(lines: DataFrame) -> DataFrame:
    """Return the column (``is_column``) and partition lines of each latest complete call."""
    return (
        skew_aware_join(
            _filter_named_lines(lines),
            get_latest_calls(_find_complete_layouts(lines)),
            CALL_KEYS,
            "inner",
        )
        .selectExpr("*", "ordinal < break_at AS is_column")
        .filter("is_column OR ordinal > partitions_at AND ordinal < marker_at")
    )


def _packed(current: DataFrame) -> DataFrame:
    """Collect each table's columns into one row. Lines are deduplicated before the shuffle."""
    column_struct = f"struct({', '.join(_COLUMN_LINE_FIELDS)})"
    return current.groupBy(*OBJECT_KEYS).agg(
        expr(
            f"sort_array(collect_set(if(is_column, {column_struct}, NULL))) AS columns"
        ),
        expr("collect_set(if(is_column, NULL, col_name)) AS partition_columns"),
    )


def _number_columns_per_table(current: DataFrame) -> DataFrame:
    numbered = _packed(current).selectExpr(
        "*", "posexplode(columns) AS (position, line)"
    )
    is_partition = "array_contains(partition_columns, line.col_name) AS is_partition"
    return numbered.selectExpr(*OBJECT_KEYS, "position", "line.*", is_partition)


def _number_columns_in_chunks(current: DataFrame) -> DataFrame:
    """Number columns in chunks. Slower, but no single task holds all of a table's columns."""
    columns = (
        current.filter("is_column")
        .select(*OBJECT_KEYS, *_COLUMN_LINE_FIELDS)
        .distinct()
    )
    join_keys = [*OBJECT_KEYS, "col_name"]
    partition_columns = (
        current.filter("NOT is_column")
        .selectExpr(*join_keys, "true AS is_partition")
        .distinct()
    )
    timeline = Timeline(OBJECT_KEYS, "ordinal", is_skewed=True)
    numbered = timeline.with_running(columns, position=count_before())
    return skew_aware_join(numbered, partition_columns, join_keys).fillna(
        False, subset="is_partition"
    )


def get_current_columns(lines: DataFrame) -> DataFrame:
    """Return one row per column from each object's latest complete call."""
    # File statistics resolve this filter without a scan.
    has_oversized_call = not lines.filter(f"ordinal >= {WIDEST_PACKED_TABLE}").isEmpty()
    number_columns = (
        _number_columns_in_chunks if has_oversized_call else _number_columns_per_table
    )
    return number_columns(_get_latest_column_lines(lines)).selectExpr(
        *OBJECT_KEYS,
        "int(position) AS column_position",
        "col_name AS column_name",
        "data_type",
        "col_comment",
        "is_partition",
    )


def detect_column_changes(lines: DataFrame) -> DataFrame:
    """Detect columns added, dropped or retyped between an object's consecutive complete calls."""
    described_at = col("described_at")
    calls = build_call_timeline(lines).with_running(
        _find_complete_layouts(lines).select(*CALL_KEYS, "break_at"),
        previous_at=max_before(described_at),
        next_at=min_after(described_at),
    )
    paired_calls = calls.filter("previous_at IS NOT NULL OR next_at IS NOT NULL")
    columns = skew_aware_join(
        _filter_named_lines(lines), paired_calls, CALL_KEYS, "inner"
    ).filter("ordinal < break_at")

    # A column is the new side of its own call's comparison and the old side of the next call's.
    comparison_times = array(
        when(col("previous_at").isNotNull(), described_at), "next_at"
    )
    is_new = col("compared_at") == described_at
    ordinal_and_type = struct("ordinal", lower(or_empty("data_type")).alias("type"))
    old_type = col("old_type")
    new_type = col("new_type")
    change = (
        when(old_type.isNull(), "ADDED")
        .when(new_type.isNull(), "DROPPED")
        .otherwise("RETYPED")
    )
    return (
        columns.withColumn("compared_at", explode(comparison_times))
        .filter(col("compared_at").isNotNull())
        .groupBy(*OBJECT_KEYS, "compared_at", lower("col_name").alias("column_name"))
        .agg(
            F.min(when(~is_new, ordinal_and_type))["type"].alias("old_type"),
            F.min(when(is_new, ordinal_and_type))["type"].alias("new_type"),
        )
        .filter(~old_type.eqNullSafe(new_type))
        .select(
            *OBJECT_KEYS,
            col("compared_at").alias("described_at"),
            "column_name",
            change.alias("change"),
            old_type,
            new_type,
        )
    )


def type_family(data_type: Column | str) -> Column:
    """Strip type parameters, returning 'decimal' for ``DECIMAL(18,2)`` or 'array' for any array."""
    return lower(substring_index(substring_index(data_type, "(", 1), "<", 1))


def estimate_type_usage(lines: DataFrame) -> DataFrame:
    """Estimate how many objects, databases and column names use each type family.

    Counts are exact up to 4,096, with a standard error of 1.6% beyond that. After the lines are
    joined to their calls, each task shuffles one sketch per family, regardless of skew.
    """

    def approx_distinct(*cols: Column | str) -> Column:
        sketch = theta_sketch_agg(xxhash64(*cols), _SKETCH_BITS)
        return F.round(theta_sketch_estimate(sketch)).cast("bigint")

    section_breaks = _find_section_layouts(lines).select(*CALL_KEYS, "break_at")
    return (
        skew_aware_join(
            lines.filter(f"NOT {_IS_SECTION_BREAK}"), section_breaks, CALL_KEYS
        )
        .filter(col("break_at").isNull() | (col("ordinal") < col("break_at")))
        .groupBy(type_family(or_empty("data_type")).alias("type_family"))
        .agg(
            approx_distinct(*OBJECT_KEYS).alias("objects"),
            approx_distinct("db_name").alias("database_count"),
            approx_distinct(lower("col_name")).alias("name_count"),
        )
    )
