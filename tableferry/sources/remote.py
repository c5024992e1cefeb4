"""Parallel JDBC reads from remote SQL databases."""

import math
from collections.abc import Callable, Iterator, Mapping
from contextlib import suppress
from dataclasses import dataclass, field
from itertools import pairwise

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import IntegralType, StringType

from tableferry.functions.names import quote_name
from tableferry.sources.catalogs import CATALOG_SETTING
from tableferry.sources.statements import OBJECT_FAILURES
from tableferry.sources.tables import overwrite_table

JDBC_FETCH_SIZE = 10_000

_BACKTICK_URL_PREFIXES = ("jdbc:mysql", "jdbc:mariadb")
_CELLS_PER_SPLIT = 16
_DEFAULT_JDBC_OPTIONS = {
    "fetchsize": str(JDBC_FETCH_SIZE),
    "preferTimestampNTZ": "true",
}
_REDACTION_SETTING = "spark.sql.redaction.options.regex"
_JDBC_CATALOG = "org.apache.spark.sql.execution.datasources.v2.jdbc.JDBCTableCatalog"


@dataclass(frozen=True)
class Connection:
    """A named JDBC connection. Only the name appears in its ``repr``.

    ``options`` are Spark JDBC options. ``credentials`` is called on every read and returns extra
    options such as ``user`` and ``password``, so secrets are never stored here and can be rotated.
    """

    name: str
    url: str = field(repr=False)
    options: Mapping[str, str] = field(default_factory=dict, repr=False)
    credentials: Callable[[], Mapping[str, str]] = field(default=dict, repr=False)

    def declare(self, spark: SparkSession) -> None:
        """Register the database as a catalog so that SQL can reference ``name.schema.table``.

        Credentials are fetched immediately and stored in the session config. ``SET`` redacts them
        and the URL regardless of key name, but code in the session can still read them with
        ``spark.conf.get``. The other methods do not modify the session config.
        """
        config_key = CATALOG_SETTING + self.name
        credentials = self.credentials()
        redaction_patterns = (
            rf"\A\Q{config_key}.{option}\E\z" for option in ("url", *credentials)
        )
        spark.conf.set(
            _REDACTION_SETTING,
            "|".join([spark.conf.get(_REDACTION_SETTING), *redaction_patterns]),
        )
        for option, value in {
            "url": self.url,
            **_DEFAULT_JDBC_OPTIONS,
            **self.options,
            **credentials,
        }.items():
            spark.conf.set(f"{config_key}.{option}", value)
        spark.conf.set(config_key, _JDBC_CATALOG)

    def without_secrets(self, message: str) -> str:
        """Redact the URL and credentials from a database or JDBC driver message."""
        for secret in sorted(
            filter(None, {self.url, *self.credentials().values()}), key=len
        )[::-1]:
            message = message.replace(secret, "(hidden)")
        return message

    def list_tables(self, spark: SparkSession) -> list[tuple[str, str]]:
        """Return the schema and name of every table, excluding views and system tables."""
        isolated_session = spark.newSession()
        catalog = quote_name(self.name)
        self.declare(isolated_session)
        namespaces = (
            row[0]
            for row in isolated_session.sql(f"SHOW NAMESPACES IN {catalog}").collect()
        )
        schemas = (
            name[1:-1].replace("``", "`") if name[0] == "`" else name
            for name in namespaces
        )
        return [
            (schema, row.tableName)
            for schema in schemas
            for row in isolated_session.sql(
                f"SHOW TABLES IN {catalog}.{quote_name(schema)}"
            ).collect()
        ]

    def quote(self, name: str) -> str:
        """Quote an identifier in the remote database's dialect to preserve its case."""
        quote_char = "`" if self.url.startswith(_BACKTICK_URL_PREFIXES) else '"'
        return quote_char + name.replace(quote_char, quote_char * 2) + quote_char

    def read_query(self, spark: SparkSession, query: str) -> DataFrame:
        """Push a query down to the remote database and read the result over one connection."""
        return spark.read.jdbc(
            self.url, f"({query}) answer", properties=self._properties()
        )

    def read_table(
        self,
        spark: SparkSession,
        table: str,
        partition_column: str | None = None,
        splits: int = 8,
    ) -> DataFrame:
        """Read a remote table in at most ``splits`` JDBC partitions with similar row counts.

        ``partition_column`` is an integer column, ideally indexed. Its values may be null,
        duplicated or skewed. It defaults to the first integer column, falling back to the total
        length of the string columns; a table with neither is read over a single connection.
        Filters and projections on the result are pushed down to the remote database.
        """
        key = (
            self.quote(partition_column)
            if partition_column
            else self._default_key(spark, table)
        )
        boundaries = self._cuts(spark, table, key, splits) if key else []
        predicates = ["1 = 1"]
        if boundaries:
            predicates = [
                f"{key} < {boundaries[0]} OR {key} IS NULL",
                *(
                    f"{key} >= {low} AND {key} < {high}"
                    for low, high in pairwise(boundaries)
                ),
                f"{key} >= {boundaries[-1]}",
            ]
        properties = self._properties()
        return spark.read.jdbc(
            self.url, table, predicates=predicates, properties=properties
        )

    def land_table(
        self,
        spark: SparkSession,
        table: str,
        target: str,
        partition_column: str | None = None,
        splits: int = 8,
    ) -> DataFrame:
        """Overwrite the catalog table ``target`` with a remote table and return the result."""
        return overwrite_table(
            self.read_table(spark, table, partition_column, splits), target
        )

    def _properties(self) -> dict[str, str]:
        return {**_DEFAULT_JDBC_OPTIONS, **self.options, **self.credentials()}

    def _default_key(self, spark: SparkSession, table: str) -> str | None:
        """Infer an integer partitioning expression that the database can evaluate for every row."""
        schema = spark.read.jdbc(self.url, table, properties=self._properties()).schema
        integer_columns = [
            self.quote(c.name) for c in schema if isinstance(c.dataType, IntegralType)
        ]
        string_columns = [
            self.quote(c.name) for c in schema if isinstance(c.dataType, StringType)
        ]
        length_function = "LEN" if self.url.startswith("jdbc:sqlserver") else "LENGTH"
        length_expr = " + ".join(
            f"COALESCE({length_function}({column}), 0)" for column in string_columns
        )
        for key in [
            *integer_columns[:1],
            *([f"({length_expr})"] if string_columns else []),
        ]:
            # Spark maps some types to string or integer that the database cannot treat as such.
            with suppress(*OBJECT_FAILURES):
                self.read_query(
                    spark, f"SELECT MIN({key}) AS low FROM {table} WHERE 1 = 0"
                ).first()
                return key
        return None

    def _cuts(
        self, spark: SparkSession, table: str, key: str, splits: int
    ) -> list[int]:
        """Compute balanced partition boundaries from histograms built by the remote database.

        With equal-width ranges, a single outlier key would put nearly all rows in one partition.
        """
        stats_select = "SELECT MIN(split_key) AS low, MAX(split_key) AS high, COUNT(split_key) AS total"
        key_subquery = f"(SELECT {key} AS split_key FROM {table}) keyed"
        low, high, total = self.read_query(
            spark, f"{stats_select} FROM {key_subquery}"
        ).first()
        if not total or splits < 2:
            return []
        rows_per_split = int(total) / splits

        def compute_buckets(low: int, high: int) -> Iterator[tuple[int, int]]:
            width = math.ceil((high - low + 1) / (splits * _CELLS_PER_SPLIT))
            bucket_query = (
                f"SELECT split_key, FLOOR(split_key / {width} - ({low // width})) AS cell "
                f"FROM {key_subquery} WHERE split_key BETWEEN {low} AND {high}"
            )
            histogram_query = (
                f"{stats_select} FROM ({bucket_query}) placed GROUP BY cell"
            )
            buckets = self.read_query(spark, histogram_query).collect()
            for min_key, max_key, row_count in sorted(buckets):
                if (
                    row_count > rows_per_split / 2
                    and min_key < max_key
                    and len(buckets) > 1
                ):
                    yield from compute_buckets(int(min_key), int(max_key))
                else:
                    yield int(min_key), int(row_count)

        boundaries = []
        cumulative_rows = 0
        previous_split = 0
        for min_key, row_count in compute_buckets(int(low), int(high)):
            split = int((cumulative_rows + row_count / 2) / rows_per_split)
            if cumulative_rows and previous_split < split < splits:
                boundaries.append(min_key)
            cumulative_rows = cumulative_rows + row_count
            previous_split = split
        return boundaries
