"""Helpers to normalize hand-edited object names, join their parts and quote them for SQL."""

import uuid
from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql.functions import concat, expr, lit, replace, substring_index

# The legacy catalog that objects are migrated from. It is never allowed as a target.
SOURCE_CATALOG = "hive_metastore"

SOURCE_PARTS = ("source_catalog", "source_database", "source_table")
TARGET_PARTS = ("target_catalog", "target_database", "target_table")


@dataclass(frozen=True)
class CatalogAddress:
    """How a catalog's objects are qualified in SQL: ``catalog.<prefix>database.table``."""

    catalog: str = SOURCE_CATALOG
    database_prefix: str = ""


def unique_name(prefix: str) -> str:
    return f"{prefix}_{uuid.uuid4().hex[:12]}"


def clean_name(*parts: str) -> Column:
    """Trim, lowercase and dot-join the given columns. Return null if any is null or blank."""
    normalized_parts = (
        f"if(trim({part}) <> '', lower(trim({part})), NULL)" for part in parts
    )
    return expr(" || '.' || ".join(normalized_parts))


def dotted(*parts: Column | str) -> Column:
    """Join the parts with dots. Return null if any part is null."""
    dot = lit(".")
    return concat(*[item for part in parts for item in (dot, part)][1:])


def qualify_with_source_catalog(*parts: Column | str) -> Column:
    """Prefix a name with the source catalog."""
    return dotted(lit(SOURCE_CATALOG), *parts)


def first_name_part(name: Column | str) -> Column:
    """Return the text before the first dot, or the whole name if it has no dot."""
    return substring_index(name, ".", 1)


def quote_multipart_name(*parts: Column) -> Column:
    """Build a backtick-quoted multipart identifier that is safe to use in SQL."""
    backtick = lit("`")
    return dotted(
        *(
            concat(backtick, replace(part, backtick, lit("``")), backtick)
            for part in parts
        )
    )


def quote_name(*parts: str) -> str:
    """Like :func:`quote_multipart_name`, but for Python strings."""
    return ".".join("`" + part.replace("`", "``") + "`" for part in parts)


def quote_text(text: str | None) -> str:
    """Return a SQL string literal safe from ``${variable}`` substitution, or ``NULL`` for None."""
    if text is None:
        return "NULL"
    return (
        "'" + text.replace("\\", "\\\\").replace("'", "\\'").replace("${", "$\\{") + "'"
    )


def format_sql_string_list(*values: str) -> str:
    """Format the values as comma-separated SQL string literals, e.g. for ``IN (...)``."""
    return ", ".join(map(quote_text, values))
