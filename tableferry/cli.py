"""Inventory a data catalog and migrate its tables and views to new catalogs."""

import argparse
import inspect
import logging
import os
import sys
from collections.abc import Callable, Sequence

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from tableferry.errors import MigrationError
from tableferry.functions.log_rows import is_failure
from tableferry.functions.names import SOURCE_CATALOG
from tableferry.operators.mapping import Policy, mapping_from_query
from tableferry.plans import migration
from tableferry.plans.export import export_catalog
from tableferry.plans.refresh import refresh_copy, verify_copy
from tableferry.plans.remote_import import import_database
from tableferry.plans.scan import append_inventory, scan_catalog
from tableferry.plans.takeover import scan_and_migrate
from tableferry.queries import audit, copies, inventory, learning, planning, views
from tableferry.schemas import DESCRIBE_ROWS, MIGRATION_LOG
from tableferry.session import build_session
from tableferry.sources.catalogs import Catalogs
from tableferry.sources.compaction import compact
from tableferry.sources.datasets import read_parquet_stream
from tableferry.sources.metastore import read_inventory
from tableferry.sources.remote import Connection
from tableferry.sources.scratch import checkpoint_reliably, disposable_scratch
from tableferry.sources.tables import DEFAULT_FORMAT
from tableferry.streaming import intake, monitoring
from tableferry.streaming.sinks import StreamOptions
from tableferry.threads import DEFAULT_WORKERS

EXIT_FINDINGS, EXIT_REFUSED = 1, 2

_KEY_VALUE_ARG_OPTIONS = {"nargs": 2, "action": "append", "default": []}

REPORTS = {
    name: report
    for module in (inventory, planning, views, audit, copies, learning)
    for name, report in vars(module).items()
    if inspect.isfunction(report)
    and report.__module__ == module.__name__
    and not name.startswith("_")
    and report.__annotations__["return"] is DataFrame
}

STREAMS = {
    "inventory": (DESCRIBE_ROWS, intake.follow_descriptions),
    "log": (MIGRATION_LOG, monitoring.collect_log),
    "status": (MIGRATION_LOG, monitoring.track_statuses),
    "failure-rate": (MIGRATION_LOG, monitoring.watch_failure_rate),
    "unassessed": (MIGRATION_LOG, monitoring.flag_unassessed),
}


def _show_counts(df: DataFrame, *columns: str) -> None:
    df.groupBy(*columns).count().orderBy(*columns).show(100, truncate=False)


def _build_connection(args: argparse.Namespace) -> Connection:
    def read_credentials() -> dict[str, str]:
        return {option: os.environ[env_var] for option, env_var in args.secret}

    return Connection("remote", args.url, dict(args.option), read_credentials)


def _build_policy(args: argparse.Namespace) -> Policy:
    return Policy(tuple(args.in_place), tuple(args.copy_providers), args.convert_others)


def _has_failures(log_df: DataFrame) -> bool:
    """Print status counts per batch and return whether any object failed."""
    _show_counts(log_df, "batch_id", "dry_run", "status")
    return not log_df.filter(is_failure()).isEmpty()


def _scan(spark: SparkSession, args: argparse.Namespace) -> None:
    """Scan a live catalog and append one row per object to an inventory table."""
    inventory_df = scan_catalog(
        Catalogs.of_session(spark),
        args.inventory_table,
        args.scan_id,
        args.catalog,
        args.databases,
        args.descriptions_table,
        args.format,
    )
    _show_counts(
        inventory_df.withColumn("failed", col("error") != ""), "failed", "table_type"
    )


def _scan_metastore(spark: SparkSession, args: argparse.Namespace) -> None:
    """Append inventory rows read directly from the metastore database, for very large catalogs."""
    inventory_df = read_inventory(spark, _build_connection(args), args.splits)
    _show_counts(
        append_inventory(inventory_df, args.inventory_table, args.scan_id, args.format),
        "table_type",
    )


def _export(spark: SparkSession, args: argparse.Namespace) -> None:
    """Export a live catalog's object listing, descriptions and DDL as datasets for the reports."""
    export_catalog(Catalogs.of_session(spark), args.data_dir, args.databases)


def _migrate(spark: SparkSession, args: argparse.Namespace) -> bool:
    """Assess or migrate the objects in a mapping and log each result."""
    log_df = migration.migrate(
        mapping_from_query(spark, args.mapping_query),
        owner=args.owner,
        log_table=args.log_table,
        log_format=args.format,
        dry_run=args.dry_run,
        policy=_build_policy(args),
        quarantine_table=args.quarantine_table,
        worklist_table=args.worklist_table,
        resume=args.resume,
        workers=args.workers,
    )
    return _has_failures(log_df)


def _take_over(spark: SparkSession, args: argparse.Namespace) -> bool:
    """Scan, map, dry-run and migrate in one command, appending to an existing inventory and log."""
    log_df = scan_and_migrate(
        Catalogs.of_session(spark),
        args.inventory_table,
        args.mapping_query,
        owner=args.owner,
        log_table=args.log_table,
        worklist_table=args.worklist_table,
        table_format=args.format,
        scan_id=args.scan_id,
        policy=_build_policy(args),
    )
    return _has_failures(log_df)


def _copy_database(spark: SparkSession, args: argparse.Namespace) -> bool:
    """Copy all tables from one database to another and log each result."""
    namespaces = tuple(args.source), tuple(args.target)
    log_df = migration.copy_database(
        Catalogs.of_session(spark), *namespaces, args.log_table
    )
    return _has_failures(log_df)


def _verify(spark: SparkSession, args: argparse.Namespace) -> bool:
    """List the partitions whose rows differ between a source table and its copy."""
    comparison_df = verify_copy(
        spark.table(args.source), spark.table(args.target), args.by
    )
    mismatches_df = checkpoint_reliably(
        comparison_df.filter("NOT is_equal").drop("is_equal")
    )
    if args.output:
        mismatches_df.write.parquet(args.output)
    else:
        for row in mismatches_df.toLocalIterator():
            print(", ".join(f"{name}={value}" for name, value in row.asDict().items()))
    return not mismatches_df.isEmpty()


def _refresh(spark: SparkSession, args: argparse.Namespace) -> None:
    """Rewrite only those partitions of a copy that differ from its source."""
    _show_counts(refresh_copy(spark.table(args.source), args.target), "change")


def _compact(spark: SparkSession, args: argparse.Namespace) -> None:
    """Compact a table's small files into fewer, larger files."""
    print(compact(spark, args.table, args.sort_by))


def _land(spark: SparkSession, args: argparse.Namespace) -> None:
    """Load a remote SQL table into a catalog table using parallel JDBC reads."""
    connection = _build_connection(args)
    target_df = connection.land_table(
        spark, args.source, args.target, args.split_on, args.splits
    )
    print(f"{args.target} holds {target_df.count()} rows")


def _import(spark: SparkSession, args: argparse.Namespace) -> bool:
    """Import all tables from a remote SQL database and log each result."""
    log_df = import_database(
        spark, _build_connection(args), args.database, args.log_table, args.splits
    )
    return _has_failures(log_df)


def _follow(spark: SparkSession, args: argparse.Namespace) -> None:
    """Run a streaming job that updates a table from Parquet files arriving in a directory."""
    schema, job = STREAMS[args.job]
    options = StreamOptions(args.checkpoint, args.interval, args.state_partitions)
    job(
        read_parquet_stream(spark, args.inbox, schema), args.table, options
    ).awaitTermination()


def _get_report_parameters(report: Callable) -> dict[str, type]:
    """Map the report's optional string and integer parameters to their types."""
    types = {str: str, str | None: str, int: int, int | None: int}
    optional_params = list(inspect.signature(report).parameters.values())[2:]
    return {
        param.name: types[param.annotation]
        for param in optional_params
        if param.annotation in types
    }


def _report(spark: SparkSession, args: argparse.Namespace) -> None:
    """Run a built-in report on a directory of Parquet datasets."""
    report = REPORTS[args.name]
    param_types = _get_report_parameters(report)
    if unknown_params := [name for name, _ in args.set if name not in param_types]:
        raise MigrationError(f"{args.name} has no parameter {unknown_params[0]}")
    report_df = report(
        spark,
        args.data_dir,
        **{name: param_types[name](value) for name, value in args.set},
    )
    if args.output:
        report_df.write.parquet(args.output)
    else:
        report_df.show(truncate=60)


def _get_docstring_summary(function: Callable) -> str:
    return function.__doc__.splitlines()[0]


def _add_connection_options(add_arg: Callable) -> None:
    add_arg("url", help="a JDBC URL without secrets")
    add_arg("--splits", type=int, default=8, help="connections used at once")
    add_arg(
        "--option",
        metavar=("KEY", "VALUE"),
        help="a JDBC option",
        **_KEY_VALUE_ARG_OPTIONS,
    )
    add_arg(
        "--secret",
        metavar=("KEY", "VARIABLE"),
        help="one read from the environment",
        **_KEY_VALUE_ARG_OPTIONS,
    )


def _add_format_option(add_arg: Callable) -> None:
    add_arg(
        "--format",
        default=DEFAULT_FORMAT,
        help="of an inventory or log that must be created",
    )


def _add_run_options(add_arg: Callable) -> None:
    add_arg("mapping_query", help="SQL that gives the nine mapping columns")
    add_arg("--owner", required=True, help="the principal that should own the targets")
    add_arg("--log-table", required=True)
    add_arg(
        "--worklist-table", help="list the batch's targets and their new owner here"
    )
    add_arg(
        "--in-place",
        nargs="+",
        default=Policy.in_place_prefixes,
        help="locations that stay",
    )
    add_arg(
        "--copy-providers", nargs="+", type=str.lower, default=Policy.copy_providers
    )
    add_arg(
        "--convert-others",
        action="store_true",
        help="make other managed tables Parquet",
    )
    _add_format_option(add_arg)


def build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="tableferry", description=__doc__)
    parser.add_argument(
        "--conf",
        metavar=("KEY", "VALUE"),
        help="a Spark setting",
        **_KEY_VALUE_ARG_OPTIONS,
    )
    subparsers = parser.add_subparsers(required=True, metavar="command")

    def add_command(
        name: str, handler: Callable, choices: dict[str, Callable] | None = None
    ) -> Callable:
        """Add a subcommand whose help lists ``choices`` and return its ``add_argument`` method."""
        epilog = "\n".join(
            f"{key}\n    {_get_docstring_summary(job)}"
            for key, job in (choices or {}).items()
        )
        subparser = subparsers.add_parser(
            name,
            help=_get_docstring_summary(handler),
            description=_get_docstring_summary(handler),
            epilog=epilog,
            formatter_class=argparse.RawDescriptionHelpFormatter,
        )
        subparser.set_defaults(run=handler)
        return subparser.add_argument

    add_arg = add_command("scan", _scan)
    add_arg("inventory_table")
    add_arg(
        "--scan-id",
        required=True,
        help="repeat it after a stop, and nothing is added twice",
    )
    add_arg("--catalog", default=SOURCE_CATALOG)
    add_arg("--databases", nargs="+", default=(), help="scan only these")
    add_arg(
        "--descriptions-table", help="also keep every description line in this table"
    )
    _add_format_option(add_arg)

    add_arg = add_command("scan-metastore", _scan_metastore)
    _add_connection_options(add_arg)
    add_arg("inventory_table")
    add_arg("--scan-id", required=True)
    _add_format_option(add_arg)

    add_arg = add_command("export", _export)
    add_arg("data_dir")
    add_arg("--databases", nargs="+", default=(), help="export only these")

    add_arg = add_command("migrate", _migrate)
    _add_run_options(add_arg)
    add_arg("--dry-run", default="true", help="the run is real only if this is 'false'")
    add_arg("--resume", action="store_true", help="skip what the log shows as migrated")
    add_arg("--quarantine-table", help="set invalid mapping rows aside here, and go on")
    add_arg(
        "--workers", type=int, default=DEFAULT_WORKERS, help="objects moved at once"
    )

    add_arg = add_command("take-over", _take_over)
    add_arg("inventory_table")
    _add_run_options(add_arg)
    add_arg("--scan-id", help="repeat it after a stop, and nothing is added twice")

    add_arg = add_command("copy-database", _copy_database)
    add_arg("--source", nargs=2, metavar=("CATALOG", "DATABASE"), required=True)
    add_arg("--target", nargs=2, metavar=("CATALOG", "DATABASE"), required=True)
    add_arg("--log-table", required=True)

    add_arg = add_command("verify", _verify)
    add_arg("source")
    add_arg("target")
    add_arg("--by", nargs="+", default=[], help="the partition columns")
    add_arg(
        "--output",
        help="a new folder for the findings as Parquet; by default they are shown",
    )

    add_arg = add_command("refresh", _refresh)
    add_arg("source")
    add_arg("target")

    add_arg = add_command("compact", _compact)
    add_arg("table")
    add_arg("--sort-by", nargs="+", default=())

    add_arg = add_command("land", _land)
    _add_connection_options(add_arg)
    add_arg("source", help="the remote table")
    add_arg("target", help="the catalog table")
    add_arg(
        "--split-on",
        help="an integer column, best an indexed one; by default one is chosen",
    )

    add_arg = add_command("import", _import)
    _add_connection_options(add_arg)
    add_arg("database", help="the catalog database that takes the tables")
    add_arg("--log-table", required=True)

    add_arg = add_command(
        "follow", _follow, {name: job for name, (_, job) in STREAMS.items()}
    )
    add_arg("job", choices=STREAMS)
    add_arg("inbox")
    add_arg("table")
    add_arg(
        "--checkpoint",
        required=True,
        help="the shared folder from which a restart resumes",
    )
    add_arg(
        "--interval", help="such as '1 minute'; without it, stop when nothing is left"
    )
    add_arg(
        "--state-partitions",
        type=int,
        help="by default the session's shuffle partitions",
    )

    signatures = {
        f"{name}({', '.join(_get_report_parameters(report))})": report
        for name, report in REPORTS.items()
    }
    add_arg = add_command("report", _report, signatures)
    add_arg("name", choices=REPORTS, metavar="name")
    add_arg("data_dir")
    add_arg(
        "--output",
        help="a new folder for the result as Parquet; by default it is shown",
    )
    add_arg(
        "--set",
        metavar=("PARAMETER", "VALUE"),
        help="as listed below",
        **_KEY_VALUE_ARG_OPTIONS,
    )
    return parser


def main(argv: Sequence[str] | None = None) -> int:
    """Run a command. Return 0 on success, 1 on failures or mismatches, or 2 if the job aborted."""
    args = build_parser().parse_args(argv)
    logging.basicConfig(format="%(message)s")
    logging.getLogger(__package__).setLevel(logging.INFO)
    try:
        with disposable_scratch():
            has_findings = args.run(build_session(settings=dict(args.conf)), args)
    except (MigrationError, AnalysisException) as error:
        print(f"tableferry: {error}", file=sys.stderr)
        return EXIT_REFUSED
    return EXIT_FINDINGS if has_findings else 0
