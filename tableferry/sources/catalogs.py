"""Resolve a mapping's logical ``catalog.database.table`` names to Spark session identifiers."""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from typing import Self

from pyspark.sql import Column, SparkSession
from pyspark.sql.functions import concat, lit, when

from tableferry.functions.names import (
    SOURCE_CATALOG,
    CatalogAddress,
    quote_name,
    quote_text,
    quote_multipart_name,
    unique_name,
)
from tableferry.sources.scratch import generate_scratch_path

SESSION_CATALOG = "spark_catalog"
CATALOG_SETTING = "spark.sql.catalog."

_NAMESPACE_SEPARATOR = "__"


@dataclass(frozen=True)
class Catalogs:
    """Resolves the logical names in mappings and logs to the physical names used in SQL.

    ``known`` maps logical catalogs to registered ones. Vanilla Spark has a single catalog for
    file-based tables and views, so other catalogs are emulated in it: ``gold.mart.sales`` becomes
    ``spark_catalog.<prefix>gold__mart.sales``. Their databases are stored under ``warehouse``.
    """

    spark: SparkSession
    known: Mapping[str, str]
    prefix: str = ""
    warehouse: str | None = None

    @classmethod
    def of_session(cls, spark: SparkSession, warehouse: str | None = None) -> Self:
        """Create a resolver for the catalogs registered in the session.

        The source resolves to the default catalog unless one is registered under its name.
        """
        config_keys = (
            key for key in spark.conf.getAll if key.startswith(CATALOG_SETTING)
        )
        names = {
            key.removeprefix(CATALOG_SETTING).partition(".")[0] for key in config_keys
        }
        names.update(row[0] for row in spark.sql("SHOW CATALOGS").collect())
        known = {
            SOURCE_CATALOG: SESSION_CATALOG,
            **{name.lower(): name for name in names},
        }
        return cls(spark, known, warehouse=warehouse)

    @classmethod
    def sandbox(cls, spark: SparkSession) -> Self:
        """Create a resolver with empty, isolated catalogs in scratch storage for a dry run."""
        return cls(
            spark,
            {},
            f"{unique_name('sandbox')}_",
            generate_scratch_path(spark, "sandbox"),
        )

    def address(self, catalog: str) -> CatalogAddress:
        if catalog in self.known:
            return CatalogAddress(self.known[catalog])
        return CatalogAddress(
            SESSION_CATALOG, f"{self.prefix}{catalog}{_NAMESPACE_SEPARATOR}"
        )

    def other_names(self, catalog: str) -> list[str]:
        """Return the aliases that resolve to the same physical catalog."""
        address = self.address(catalog)
        return [
            name
            for name in self.known
            if name != catalog and self.address(name) == address
        ]

    def is_in_source(
        self, catalog: str, database: str, target_catalogs: Sequence[str]
    ) -> bool:
        """Return whether a database belongs to the source and not to a target emulated in it."""

        def contains_database(name: str) -> bool:
            address = self.address(name)
            return address.catalog.lower() == catalog and database.startswith(
                address.database_prefix
            )

        return contains_database(SOURCE_CATALOG) and not any(
            map(contains_database, target_catalogs)
        )

    def identifier(self, catalog: str, database: str, *table: str) -> str:
        """Return the quoted, fully qualified identifier of a database or table."""
        address = self.address(catalog)
        return quote_name(address.catalog, address.database_prefix + database, *table)

    def spell(self, catalog: Column, database: Column, table: Column) -> Column:
        """Build the column expression equivalent of :meth:`identifier`."""
        prefixed_database = concat(
            lit(self.prefix), catalog, lit(_NAMESPACE_SEPARATOR), database
        )
        name = quote_multipart_name(lit(SESSION_CATALOG), prefixed_database, table)
        for logical, physical in self.known.items():
            resolved_name = quote_multipart_name(lit(physical), database, table)
            name = when(catalog == logical, resolved_name).otherwise(name)
        return name

    def create_database(self, catalog: str, database: str) -> None:
        statement = (
            f"CREATE DATABASE IF NOT EXISTS {self.identifier(catalog, database)}"
        )
        if self.warehouse and catalog not in self.known:
            statement += (
                f" LOCATION {quote_text(f'{self.warehouse}/{catalog}/{database}')}"
            )
        self.spark.sql(statement)
