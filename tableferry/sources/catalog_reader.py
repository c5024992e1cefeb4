"""Read object listings, descriptions and DDL from a live catalog as DataFrames.

Each description ends with the database and object name from the listing, because a catalog may
store a database under a different name, and some catalogs omit both from their descriptions.
"""

import re
from collections.abc import Iterator, Sequence
from datetime import UTC, datetime
from itertools import batched, chain, groupby
from operator import itemgetter

from pyspark.sql import Column, DataFrame, Row
from pyspark.sql.functions import (
    col,
    format_string,
    length,
    lit,
    posexplode,
    regexp_count,
    split,
    substr,
    substring_index,
)

from tableferry.functions.names import SOURCE_CATALOG, quote_name, quote_text
from tableferry.operators.descriptions import (
    CALL_KEYS,
    DETAIL_KEYS,
    DETAILS_MARKER,
    OBJECT_KEYS,
    get_listed_objects,
)
from tableferry.schemas import DESCRIBE_ROWS, OBJECT_LISTING, TEXT, struct_of
from tableferry.sources.catalogs import Catalogs
from tableferry.sources.live_views import normalize_sql
from tableferry.sources.statements import OBJECT_FAILURES, create_chunked_dataframe
from tableferry.sources.table_specs import fetch_ddl
from tableferry.sources.tables import get_table_details
from tableferry.threads import parallel_map_unordered

OBJECTS_PER_SUMMARY = 200

_SUMMARY_SCHEMA = struct_of(
    **{name: DESCRIBE_ROWS[name].dataType for name in CALL_KEYS}, information=TEXT
)
_DEFINITION_SCHEMA = struct_of(object_name=TEXT, ddl=TEXT, namespace=TEXT, error=TEXT)


def list_databases(catalogs: Catalogs, catalog: str = SOURCE_CATALOG) -> list[str]:
    address = catalogs.address(catalog)
    namespace_rows = catalogs.spark.sql(
        f"SHOW NAMESPACES IN {quote_name(address.catalog)}"
    ).collect()
    names = (row[0].strip("`") for row in namespace_rows)
    prefix = address.database_prefix
    return [name.removeprefix(prefix) for name in names if name.startswith(prefix)]


def list_objects(
    catalogs: Catalogs, catalog: str = SOURCE_CATALOG, databases: Sequence[str] = ()
) -> DataFrame:
    """List the tables and views in the given databases, or in all databases by default."""
    spark = catalogs.spark
    databases = databases or list_databases(catalogs, catalog)

    def show_tables(database: str) -> tuple[str, DataFrame]:
        return database, spark.sql(
            f"SHOW TABLES IN {catalogs.identifier(catalog, database)}"
        )

    objects = (
        {
            "db_name": database,
            "table_name": row.tableName,
            "is_temporary": row.isTemporary,
        }
        for database, tables_df in parallel_map_unordered(spark, databases, show_tables)
        for row in tables_df.coalesce(1).toLocalIterator()
    )
    return create_chunked_dataframe(spark, objects, OBJECT_LISTING)


def describe_objects(
    catalogs: Catalogs, objects_df: DataFrame, catalog: str = SOURCE_CATALOG
) -> DataFrame:
    """Describe objects and their columns with one call each. Failures become error rows."""
    spark = catalogs.spark

    def describe_object(row: Row) -> list[dict]:
        call_metadata = {**row.asDict(), "described_at": datetime.now(UTC)}
        try:
            describe_rows = spark.sql(
                f"DESCRIBE EXTENDED {catalogs.identifier(catalog, *row)}"
            ).collect()
        except OBJECT_FAILURES as exc:
            return [{**call_metadata, "ordinal": 0, "error": str(exc)}]
        describe_rows += [("Database", row.db_name, ""), ("Table", row.table_name, "")]
        return [
            {
                **call_metadata,
                "ordinal": ordinal,
                "col_name": key,
                "data_type": value,
                "col_comment": comment,
            }
            for ordinal, (key, value, comment) in enumerate(describe_rows)
        ]

    descriptions = parallel_map_unordered(
        spark, objects_df.select(*OBJECT_KEYS).toLocalIterator(), describe_object
    )
    return create_chunked_dataframe(
        spark, chain.from_iterable(descriptions), DESCRIBE_ROWS
    )


def _fetch_summaries(
    catalogs: Catalogs, objects_df: DataFrame, catalog: str
) -> DataFrame:
    """Fetch the free-text ``SHOW TABLE EXTENDED`` summary of each object, in batches."""
    spark = catalogs.spark

    def generate_batches() -> Iterator[tuple[str, list[str]]]:
        sorted_rows = objects_df.orderBy(*OBJECT_KEYS).toLocalIterator()
        for database, rows in groupby(sorted_rows, itemgetter("db_name")):
            safe_names = (
                row.table_name
                for row in rows
                if re.fullmatch(r"[a-z0-9_]+", row.table_name)
            )
            yield from (
                (database, names) for names in batched(safe_names, OBJECTS_PER_SUMMARY)
            )

    def fetch_batch(batch: tuple[str, list[str]]) -> list[dict]:
        database, names = batch
        namespace = catalogs.identifier(catalog, database)
        pattern = quote_text("|".join(names))
        try:
            summary_rows = spark.sql(
                f"SHOW TABLE EXTENDED IN {namespace} LIKE {pattern}"
            ).collect()
        except OBJECT_FAILURES:
            return []
        call_metadata = {"db_name": database, "described_at": datetime.now(UTC)}
        return [
            {
                **call_metadata,
                "table_name": row.tableName,
                "information": row.information,
            }
            for row in summary_rows
            if not row.isTemporary
        ]

    return create_chunked_dataframe(
        spark,
        chain.from_iterable(
            parallel_map_unordered(spark, generate_batches(), fetch_batch)
        ),
        _SUMMARY_SCHEMA,
    )


def describe_in_bulk(
    catalogs: Catalogs, listing_df: DataFrame, catalog: str = SOURCE_CATALOG
) -> DataFrame:
    """Describe objects without their columns, using one call per ``OBJECTS_PER_SUMMARY`` objects.

    A summary consists of ``Key: value`` lines, which can also appear inside a comment or view SQL.
    It is considered valid only if each key occurs exactly the expected number of times. Objects
    without a valid summary, including those whose batch failed, are described individually.
    """

    def count_occurrences(key: str) -> Column:
        return regexp_count("information", lit(f"(?m)^{key}: "))

    is_table = (~col("information").rlike("(?m)^Type: VIEW$")).cast("int")
    expected_counts = {
        "Database": 1,
        "Table": 1,
        "Type": 1,
        "Provider": is_table,
        "Location": is_table,
    }
    objects_df = get_listed_objects(listing_df)
    valid_df = _fetch_summaries(catalogs, objects_df, catalog)
    for key, expected_count in expected_counts.items():
        valid_df = valid_df.filter(count_occurrences(key) == expected_count)

    key = substring_index("line", ": ", 1)
    value = substr("line", length(key) + len(": ") + 1)
    text = format_string(
        f"{DETAILS_MARKER}\n%s\nDatabase: %s\nTable: %s", "information", *OBJECT_KEYS
    )
    parsed_df = (
        valid_df.select(
            *CALL_KEYS, posexplode(split(text, "\n")).alias("ordinal", "line")
        )
        .filter(key.isin(DETAILS_MARKER, *DETAIL_KEYS.values()))
        .select(*CALL_KEYS, "ordinal", key.alias("col_name"), value.alias("data_type"))
    )
    fallback_df = describe_objects(
        catalogs, objects_df.join(valid_df, list(OBJECT_KEYS), "left_anti"), catalog
    )
    return fallback_df.unionByName(parsed_df, allowMissingColumns=True)


def fetch_definitions(catalogs: Catalogs, objects_df: DataFrame) -> DataFrame:
    """Fetch the ``ddl`` for each source ``object_name``, recording any failure in ``error``.

    Objects flagged ``is_serde`` use Hive DDL syntax, since Spark's would lose the storage format.
    Views also include the ``namespace`` in which they were created.
    """
    spark = catalogs.spark

    def fetch_definition(row: Row) -> dict:
        name = catalogs.identifier(SOURCE_CATALOG, *row.object_name.split(".", 1))
        try:
            result = {"ddl": fetch_ddl(spark, name, row.is_serde)}
            if result["ddl"].startswith("CREATE VIEW"):
                result["ddl"] = normalize_sql(result["ddl"])
                result["namespace"] = get_table_details(spark, name).get(
                    "View Catalog and Namespace"
                )
        except OBJECT_FAILURES as exc:
            result = {"error": str(exc)}
        return {"object_name": row.object_name, **result}

    object_rows = objects_df.select("object_name", "is_serde").toLocalIterator()
    return create_chunked_dataframe(
        spark,
        parallel_map_unordered(spark, object_rows, fetch_definition),
        _DEFINITION_SCHEMA,
    )
