"""Migrate one object in live catalogs: register, recreate or copy a table, or create a view.

Every step is safe to retry. A replacement is prepared before the existing target is dropped,
sources are never modified, and table data is copied by a regular Spark job without a shuffle.
"""

from collections.abc import Sequence

from pyspark.sql import Row

from tableferry.errors import MigrationError
from tableferry.functions.log_rows import ERROR, SUCCESS
from tableferry.functions.names import (
    SOURCE_PARTS,
    TARGET_PARTS,
    quote_name,
    quote_text,
    unique_name,
)
from tableferry.operators.mapping import (
    CONVERT,
    COPY,
    CREATE_VIEW,
    RECREATE,
    REGISTER,
    SERDE_PROVIDER,
    UNSUPPORTED,
)
from tableferry.operators.view_text import REPLACE_VIEW
from tableferry.sources.catalogs import Catalogs
from tableferry.sources.live_views import resolve_view_dependencies
from tableferry.sources.partitions import mirror_partitions
from tableferry.sources.statements import OBJECT_FAILURES
from tableferry.sources.table_specs import TableSpec, build_target_ddl
from tableferry.sources.tables import get_table_details

CONVERTED_FORMAT = "parquet"

# Formats whose partitions are directories that must be registered in the catalog.
_FOLDER_FORMATS = (
    "avro",
    "csv",
    "json",
    "orc",
    "parquet",
    "text",
    "xml",
    SERDE_PROVIDER,
)


class StepAttempt:
    """Runs one work list step and records the SQL statements issued for it."""

    def __init__(self, catalogs: Catalogs, step: Row, target_catalogs: Sequence[str]):
        self.catalogs = catalogs
        self.spark = catalogs.spark
        self.step = step
        self.target_catalogs = target_catalogs
        self.source = catalogs.identifier(*(step[part] for part in SOURCE_PARTS))
        self.target = catalogs.identifier(*(step[part] for part in TARGET_PARTS))
        self.issued: list[str] = []

    def run(self) -> dict:
        """Execute the step and return its outcome. Per-object failures are returned, not raised."""
        step = self.step
        handlers = {
            REGISTER: self._expose_files,
            RECREATE: self._expose_files,
            COPY: self._copy,
            CONVERT: self._copy,
            CREATE_VIEW: self._create_view,
            UNSUPPORTED: self._refuse,
        }
        try:
            if self.source == self.target:
                raise MigrationError(
                    f"{step.target_name} is the source itself in this session"
                )
            status, description = (
                SUCCESS,
                f"{step.target_name} {handlers[step.action]()}",
            )
        except OBJECT_FAILURES as exc:
            status, description = ERROR, str(exc)
        is_view = step.action == CREATE_VIEW
        return {
            "source_table": step.source_name,
            "target_table": step.target_name,
            "table_location": "" if is_view else step.table_location,
            "table_type": step.table_type,
            "table_provider": "" if is_view else step.table_provider,
            "command": ";\n".join(self.issued),
            "status": status,
            "description": description,
        }

    def _expose_files(self) -> str:
        source_spec = self._source_spec()
        if not source_spec.location:
            raise MigrationError(f"{self.step.source_name} has no files to register")
        is_serde = source_spec.provider == SERDE_PROVIDER
        if self.step.action == RECREATE or is_serde:
            statement = build_target_ddl(self.spark, self.source, self.target, is_serde)
            if source_spec.kind == "MANAGED":
                statement += f"LOCATION {quote_text(source_spec.location)}"
        else:
            statement = source_spec.create_statement(self.target)

        if self._has_old_target(source_spec, replaceable=("EXTERNAL",)):
            self._issue(f"DROP TABLE {self.target}")
        self._issue(statement)
        if _has_partition_folders(source_spec):
            self._add_partitions()
        if source_spec.kind == "MANAGED":
            return "now reads the source's files, which dropping the managed source would delete"
        return "now reads the source's files"

    def _add_partitions(self) -> None:
        """Add the source's partitions to the target. On failure, drop the incomplete target."""
        try:
            if (
                get_table_details(self.spark, self.source).get("Partition Provider")
                == "Catalog"
            ):
                mirror_partitions(self.spark, self.source, self.target)
            else:
                self._issue(f"ALTER TABLE {self.target} RECOVER PARTITIONS")
        except OBJECT_FAILURES:
            self._issue(f"DROP TABLE {self.target}")
            raise

    def _copy(self) -> str:
        source_spec = self._source_spec()
        must_convert = self.step.action == CONVERT or source_spec.provider in (
            SERDE_PROVIDER,
            None,
        )
        target_spec = source_spec.as_managed(CONVERTED_FORMAT if must_convert else None)
        if self._has_old_target(source_spec, replaceable=("MANAGED", "EXTERNAL")):
            self._swap_in(target_spec)
        else:
            self._fill(self.target, target_spec)
        return f"now holds its own copy, as {target_spec.provider}"

    def _create_view(self) -> str:
        command = self.step.command
        if command is None or not command.startswith(REPLACE_VIEW + self.target):
            default_message = (
                "The source's definition gives no view in the target catalog"
            )
            raise MigrationError(self.step.error or default_message)
        if self.step.unmade:
            raise MigrationError(f"It reads {self.step.unmade}, which was not migrated")
        for name_parts in resolve_view_dependencies(self.spark, command):
            if self.catalogs.is_in_source(*name_parts[:2], self.target_catalogs):
                raise MigrationError(
                    f"It would still read the source object {'.'.join(name_parts)}"
                )
        self._issue(command)
        return "now reads the migrated objects"

    def _refuse(self) -> str:
        provider = self.step.table_provider
        raise MigrationError(
            f"The policy neither copies nor converts managed {provider} tables"
        )

    def _issue(self, statement: str) -> None:
        if not self.issued:
            self.catalogs.create_database(
                self.step.target_catalog, self.step.target_database
            )
        self.issued.append(statement)
        self.spark.sql(statement)

    def _source_spec(self) -> TableSpec:
        if not self.spark.catalog.tableExists(self.source):
            raise MigrationError(f"{self.step.source_name} does not exist")
        return TableSpec.of(self.spark, self.source)

    def _has_old_target(
        self, source_spec: TableSpec, replaceable: tuple[str, ...]
    ) -> bool:
        """Return whether the target exists. Raise if it exists but must not be replaced."""
        if not self.spark.catalog.tableExists(self.target):
            return False
        existing = get_table_details(self.spark, self.target)
        if existing["Type"] not in replaceable:
            raise MigrationError(
                f"{self.step.target_name} exists as a {existing['Type']} object"
            )
        if existing["Type"] == "MANAGED" and f"{source_spec.location}/".startswith(
            f"{existing.get('Location')}/"
        ):
            raise MigrationError(
                f"Replacing {self.step.target_name} would delete the source"
            )
        return True

    def _fill(self, table: str, target_spec: TableSpec) -> None:
        """Create the table before loading it, so that an interruption leaves no orphaned files."""
        self._issue(target_spec.create_statement(table))
        try:
            self._issue(f"INSERT INTO {table} BY NAME SELECT * FROM {self.source}")
        except OBJECT_FAILURES:
            self._issue(f"DROP TABLE {table}")
            raise

    def _swap_in(self, target_spec: TableSpec) -> None:
        """Load a staging table and swap it in. The target stays usable until the load completes."""
        catalog, database, table = (self.step[part] for part in TARGET_PARTS)
        staging_table = self.catalogs.identifier(
            catalog, database, unique_name("incoming")
        )
        self._fill(staging_table, target_spec)
        self._issue(f"DROP TABLE {self.target}")
        physical_database = self.catalogs.address(catalog).database_prefix + database
        self._issue(
            f"ALTER TABLE {staging_table} RENAME TO {quote_name(physical_database, table)}"
        )
        if _has_partition_folders(target_spec):
            # Not every catalog updates partition locations when the table directory moves.
            self._issue(f"MSCK REPAIR TABLE {self.target} SYNC PARTITIONS")


def _has_partition_folders(spec: TableSpec) -> bool:
    return bool(spec.partition_columns) and spec.provider in _FOLDER_FORMATS
