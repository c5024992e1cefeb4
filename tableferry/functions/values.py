"""Single-column conversion helpers."""

from pyspark.sql import Column
from pyspark.sql.functions import date_from_unix_date, expr, floor, unix_seconds

MICROS_PER_HOUR = 3_600_000_000

_SECONDS_PER_DAY = 86_400


def lowered(column: str) -> Column:
    """Lowercase a string column, keeping its name."""
    return expr(f"lower({column}) AS {column}")


def or_empty(column: str) -> Column:
    """Replace nulls in a string column with '', keeping its name."""
    return expr(f"coalesce({column}, '') AS {column}")


def utc_day(timestamp: Column | str) -> Column:
    """Return the UTC date of a timestamp, regardless of the session time zone."""
    return date_from_unix_date(
        floor(unix_seconds(timestamp) / _SECONDS_PER_DAY).cast("int")
    )
