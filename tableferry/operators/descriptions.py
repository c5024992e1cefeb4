"""Parse the output lines of DESCRIBE EXTENDED.

A *call* is the output of one DESCRIBE: the object's columns, its partition columns, a marker line,
then key-value *details*. A call is *complete* if it has the marker and no error.

Calls are aggregated using only ``min`` and ``max``. Both combine map-side and ignore duplicates,
so a very large or heavily duplicated call costs no task more than its share of the scan.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import expr, regexp_extract, struct

from tableferry.functions.names import format_sql_string_list
from tableferry.operators.skew import Timeline, has_hot_key

# Section headings in the output of DESCRIBE EXTENDED.
DETAILS_MARKER = "# Detailed Table Information"
PARTITIONS_MARKER = "# Partition Information"
IS_MARKER = f"col_name = '{DETAILS_MARKER}'"
IS_COMPLETE = "marker_at IS NOT NULL AND error IS NULL"

# Maps each output column name to the detail key it is read from.
DETAIL_KEYS = {
    "reported_database": "Database",
    "reported_table": "Table",
    "table_type": "Type",
    "table_location": "Location",
    "table_provider": "Provider",
    "statistics": "Statistics",
}

OBJECT_KEYS = ("db_name", "table_name")
CALL_KEYS = (*OBJECT_KEYS, "described_at")
STORAGE_DETAILS = ("table_type", "table_location", "table_provider")


def first_matching_ordinal(condition: str, alias: str) -> Column:
    """Return an aggregate for the ordinal of a call's first line matching a SQL condition."""
    return expr(f"min(if({condition}, ordinal, NULL)) AS {alias}")


def is_complete() -> Column:
    """Return a predicate matching the complete calls in the output of :func:`summarize_calls`."""
    return expr(IS_COMPLETE)


def filter_detail_lines(lines: DataFrame, details: Sequence[str]) -> DataFrame:
    """Keep only marker, error and requested detail lines. The filter is pushed down to the scan."""
    keys_sql = format_sql_string_list(
        DETAILS_MARKER, *(DETAIL_KEYS[name] for name in details)
    )
    return lines.filter(f"col_name IN ({keys_sql}) OR error <> ''")


def summarize_calls(lines: DataFrame, details: Sequence[str]) -> DataFrame:
    """Return one row per call with its marker ordinal, max error and each detail's last line."""
    last_line_template = (
        "max(if(col_name = '{key}', struct(ordinal, data_type), NULL)) AS {name}"
    )
    return lines.groupBy(*CALL_KEYS).agg(
        first_matching_ordinal(IS_MARKER, "marker_at"),
        expr("max(if(error <> '', error, NULL)) AS error"),
        *(
            expr(last_line_template.format(key=DETAIL_KEYS[name], name=name))
            for name in details
        ),
    )


def detail_value_sql(name: str) -> str:
    """Build SQL that reads a detail's value from its last line in a summary, defaulting to ''.

    A line above the marker is ignored: it is a data column with the same name as a detail key.
    """
    is_detail = f"marker_at IS NULL OR {name}.ordinal > marker_at"
    return f"coalesce(if({is_detail}, {name}.data_type, NULL), '')"


def extract_details(summaries: DataFrame, details: Sequence[str]) -> DataFrame:
    """Replace each detail's last line with its value, using :func:`detail_value_sql`."""
    return summaries.withColumns(
        {name: expr(detail_value_sql(name)) for name in details}
    )


def get_complete_calls(
    lines: DataFrame, details: Sequence[str] = STORAGE_DETAILS
) -> DataFrame:
    """Return one row per complete call, with the requested details."""
    summaries = summarize_calls(filter_detail_lines(lines, details), details).filter(
        is_complete()
    )
    return extract_details(summaries, details).select(*CALL_KEYS, *details)


def get_latest_calls(calls: DataFrame) -> DataFrame:
    """Return the latest call for each object. Expects one row per call."""
    value_columns = [name for name in calls.columns if name not in CALL_KEYS]
    latest_call = F.max(struct("described_at", *value_columns)).alias("newest")
    return calls.groupBy(*OBJECT_KEYS).agg(latest_call).select(*OBJECT_KEYS, "newest.*")


def get_latest_details(
    lines: DataFrame, details: Sequence[str] = STORAGE_DETAILS
) -> DataFrame:
    """Return the details of each object's latest complete call, omitting objects without one."""
    return get_latest_calls(get_complete_calls(lines, details))


def build_call_timeline(lines: DataFrame) -> Timeline:
    """Build a timeline of each object's calls, split into chunks if any object is a hot key."""
    markers = lines.filter(IS_MARKER)
    return Timeline(OBJECT_KEYS, "described_at", has_hot_key(markers, OBJECT_KEYS))


def size_in_bytes() -> Column:
    """Parse the size in bytes from the ``statistics`` detail; null if it has no size."""
    return regexp_extract("statistics", r"\A([0-9]{1,18}) bytes", 1).try_cast("bigint")


def get_listed_objects(listing: DataFrame) -> DataFrame:
    """Return the distinct catalog objects in a listing, excluding temporary views."""
    return listing.filter("NOT is_temporary").select(*OBJECT_KEYS).distinct()
