"""Read a live table's definition and generate the DDL to recreate it under a new name."""

import json
import re
from dataclasses import dataclass, field, replace
from typing import Self

from pyspark.errors import AnalysisException
from pyspark.sql import SparkSession
from pyspark.sql.functions import col, lit
from pyspark.sql.types import StructField, StructType

from tableferry.errors import MigrationError
from tableferry.functions.names import quote_name, quote_text
from tableferry.functions.table_text import rename_table_in_ddl
from tableferry.sources.tables import read_table, get_table_details

# Spark's placeholder for redacted secrets, and its metadata key for CHAR and VARCHAR column types.
_REDACTED = "*********(redacted)"
_DECLARED_TYPE_KEY = "__CHAR_VARCHAR_TYPE_STRING"

# Metastore-managed properties that must not be copied to another table.
_INTERNAL_PROPERTIES = {
    "transient_lastDdlTime",
    "EXTERNAL",
    "external.table.purge",
    "TRANSLATED_TO_EXTERNAL",
}

_PROPERTY_LINE = re.compile(r"^(  '[^']*' = )'(.*)'([,)])$", re.MULTILINE)


@dataclass(frozen=True)
class TableSpec:
    """A table's schema and storage metadata. Only file-based tables have a provider or location."""

    kind: str
    provider: str | None
    location: str | None
    schema: StructType
    partition_columns: tuple[str, ...] = ()
    bucket_columns: tuple[str, ...] = ()
    sort_columns: tuple[str, ...] = ()
    buckets: int = 0
    comment: str | None = None
    options: dict[str, str] = field(default_factory=dict)
    properties: dict[str, str] = field(default_factory=dict)

    @classmethod
    def of(cls, spark: SparkSession, table: str) -> Self:
        metadata = _describe_table(spark, table)
        if metadata["type"] == "VIEW":
            raise MigrationError(f"{table} is a view, not a table")
        options = metadata.get("storage_properties", {})
        properties = metadata.get("table_properties", {})
        return cls(
            kind=metadata["type"],
            provider=metadata.get("provider", "").lower() or None,
            location=metadata.get("location"),
            schema=read_table(spark, table).schema,
            partition_columns=tuple(metadata.get("partition_columns", ())),
            bucket_columns=tuple(metadata.get("bucket_columns", ())),
            sort_columns=tuple(metadata.get("sort_columns", ())),
            buckets=metadata.get("num_buckets", 0),
            comment=metadata.get("comment"),
            options={
                key: value for key, value in options.items() if key.lower() != "path"
            },
            properties={
                key: value
                for key, value in properties.items()
                if key not in _INTERNAL_PROPERTIES
            },
        )

    def as_managed(self, provider: str | None = None) -> Self:
        """Return this spec as a managed table. Changing the provider clears the storage options."""
        managed_spec = replace(self, kind="MANAGED", location=None)
        if provider in (None, self.provider):
            return managed_spec
        return replace(managed_spec, provider=provider, options={})

    def create_statement(self, table: str) -> str:
        clauses = [
            f"CREATE TABLE {table} ({', '.join(map(_column_definition, self.schema))})",
            f"USING {self.provider}",
            self.options and f"OPTIONS {_pairs(self.options)}",
            self.partition_columns
            and f"PARTITIONED BY {_format_identifier_list(self.partition_columns)}",
            self.bucket_columns
            and f"CLUSTERED BY {_format_identifier_list(self.bucket_columns)}",
            self.sort_columns
            and f"SORTED BY {_format_identifier_list(self.sort_columns)}",
            self.buckets and f"INTO {self.buckets} BUCKETS",
            self.location and f"LOCATION {quote_text(self.location)}",
            self.comment and f"COMMENT {quote_text(self.comment)}",
            self.properties and f"TBLPROPERTIES {_pairs(self.properties)}",
        ]
        return _redact_secrets("\n".join(filter(None, clauses)))


def fetch_ddl(spark: SparkSession, name: str, as_serde: bool) -> str:
    """Fetch the ``CREATE`` statement for a table or view from the catalog."""
    return spark.sql(
        f"SHOW CREATE TABLE {name}{' AS SERDE' if as_serde else ''}"
    ).collect()[0][0]


def build_target_ddl(
    spark: SparkSession, source: str, target: str, as_serde: bool
) -> str:
    """Return the source's ``CREATE TABLE`` statement with only the table name changed."""
    ddl_df = spark.sql("VALUES (?) AS shown(ddl)", [fetch_ddl(spark, source, as_serde)])
    statement = ddl_df.select(rename_table_in_ddl(col("ddl"), lit(target))).first()[0]
    if statement is None:
        raise MigrationError(f"The definition of {source} does not create a table")

    # SHOW CREATE TABLE escapes quotes but not backslashes in options, so '\N' would replay as 'N'.
    def escape_property(match: re.Match) -> str:
        return match[1] + quote_text(match[2].replace("\\'", "'")) + match[3]

    return _redact_secrets(_PROPERTY_LINE.sub(escape_property, statement))


def _describe_table(spark: SparkSession, table: str) -> dict:
    """Return ``DESCRIBE ... AS JSON`` metadata, with a fallback for V2 catalogs that lack it."""
    try:
        return json.loads(
            spark.sql(f"DESCRIBE EXTENDED {table} AS JSON").collect()[0][0]
        )
    except AnalysisException as exc:
        if exc.getCondition() != "NOT_SUPPORTED_COMMAND_FOR_V2_TABLE":
            raise
    columns = spark.catalog.listColumns(table)
    return {
        **{
            key.lower(): value for key, value in get_table_details(spark, table).items()
        },
        "partition_columns": [column.name for column in columns if column.isPartition],
        "table_properties": dict(spark.sql(f"SHOW TBLPROPERTIES {table}").collect()),
    }


def _redact_secrets(statement: str) -> str:
    if _REDACTED in statement:
        raise MigrationError(
            "The definition cannot be replayed, as the catalog hides a secret"
        )
    return statement


def _column_definition(column: StructField) -> str:
    data_type = column.metadata.get(_DECLARED_TYPE_KEY, column.dataType.simpleString())
    if "struct<" in data_type:
        # Unlike simpleString(), toDDL() quotes nested field names.
        data_type = StructType().add("c", column.dataType).toDDL().removeprefix("c ")
    definition = f"{quote_name(column.name)} {data_type}"
    if comment := column.metadata.get("comment"):
        definition += f" COMMENT {quote_text(comment)}"
    return definition


def _format_identifier_list(names: tuple[str, ...]) -> str:
    return f"({', '.join(map(quote_name, names))})"


def _pairs(entries: dict[str, str]) -> str:
    pairs = (
        f"{quote_text(key)} = {quote_text(value)}" for key, value in entries.items()
    )
    return f"({', '.join(pairs)})"
