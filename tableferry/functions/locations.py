"""String operations on storage URLs. None of these access the file system."""

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql.functions import (
    call_function,
    expr,
    left,
    length,
    lit,
    lower,
    rtrim,
    sequence,
    size,
    split,
    substring_index,
    transform,
    when,
)

from tableferry.functions.names import quote_text

# Prefixes of mounted or cloud storage. Files under them are left in place during a migration.
MOUNT_PREFIX = "dbfs:/mnt"
IN_PLACE_PREFIXES = (MOUNT_PREFIX, "abfss://")


def starts_with_any(column: str, prefixes: Sequence[str]) -> Column:
    """Check whether a location starts with any of the prefixes (case-sensitive)."""
    conditions = (f"startswith({column}, {quote_text(prefix)})" for prefix in prefixes)
    return expr(" OR ".join(conditions) or "false")


def strip_trailing_slashes(url: Column | str) -> Column:
    return rtrim(url, lit("/"))


def storage_scheme(url: Column) -> Column:
    """Return the lowercase URL scheme (the text before the first colon), or '' if there is none."""
    return when(url.contains(":"), lower(substring_index(url, ":", 1))).otherwise("")


def parent_folder(path: Column) -> Column:
    """Return the path before the last slash, or null if there is no slash."""
    last_segment = substring_index(path, "/", -1)
    return when(path.contains("/"), left(path, length(path) - length(last_segment) - 1))


def path_and_ancestors(path: Column) -> Column:
    """Return an array of every prefix that ends just before a slash, plus the path itself."""
    depths = sequence(lit(1), size(split(path, "/")))
    return transform(
        depths, lambda n: call_function("substring_index", path, lit("/"), n)
    )
