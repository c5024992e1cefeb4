"""End-to-end CLI tests, from scanning a catalog to verifying the migrated tables."""

import subprocess
import sys

import pytest

from tableferry.cli import EXIT_FINDINGS, EXIT_REFUSED, REPORTS, main
from tableferry.queries.planning import DEFAULT_MAPPING_QUERY
from tableferry.schemas import MIGRATION_LOG
from tableferry.sources.catalogs import Catalogs
from tableferry.sources.scratch import create_scratch_database
from tableferry.sources.table_specs import TableSpec
from tests.support import assert_rows_equal, create_df, make_log_row


def test_scan_migrate_verify_and_refresh(spark, capsys):
    source_db = create_scratch_database(spark, "sales")
    admin_db = create_scratch_database(spark, "admin")
    source = f"{source_db}.t"
    target = f"main__{source_db}.t"
    spark.sql(
        f"CREATE TABLE {source} USING orc PARTITIONED BY (p) AS SELECT 1 AS id, 'a' AS p"
    )
    assert (
        main(
            [
                "scan",
                f"{admin_db}.inventory",
                "--scan-id",
                "1",
                "--databases",
                source_db,
            ]
        )
        == 0
    )

    query = f"""
        SELECT 'hive_metastore' AS source_catalog, db_name AS source_database,
            table_name AS source_table, 'main' AS target_catalog, db_name AS target_database,
            table_name AS target_table, * FROM {admin_db}.inventory
    """
    migrate_args = ["migrate", query, "--log-table", f"{admin_db}.log"]
    assert main([*migrate_args, "--owner", "stewards", "--in-place", "file:"]) == 0
    assert not spark.catalog.tableExists(target)

    live_run_args = [*migrate_args, "--dry-run", "false", "--owner"]
    assert main([*live_run_args, " "]) == EXIT_REFUSED
    assert main([*live_run_args, "stewards"]) == EXIT_FINDINGS
    assert (
        main([*live_run_args, "stewards", "--copy-providers", "ORC", "--resume"]) == 0
    )

    spark.sql(f"INSERT INTO {source} VALUES (2, 'b')")
    assert main(["verify", source, target, "--by", "p"]) == EXIT_FINDINGS
    assert main(["refresh", source, target]) == 0
    assert main(["verify", source, target]) == 0
    assert main(["verify", source, f"{target}_mistyped"]) == EXIT_REFUSED
    assert main(["compact", f"{admin_db}.log"]) == 0
    assert "ADDED" in capsys.readouterr().out


def test_verify_reports_all_findings(spark, table, capsys, tmp_path):
    spark.range(60).write.saveAsTable(table)
    spark.range(30).write.saveAsTable(f"{table}_copy")
    verify_args = ["verify", table, f"{table}_copy", "--by", "id"]
    assert (
        main(verify_args)
        == main([*verify_args, "--output", str(tmp_path / "found")])
        == EXIT_FINDINGS
    )
    assert capsys.readouterr().out.count("missing_rows=1") == 30
    assert spark.read.parquet(str(tmp_path / "found")).count() == 30


def test_take_over_creates_missing_tables_in_requested_format(
    spark, monkeypatch, catalogs
):
    catalogs.create_database("hive_metastore", "d")
    for name in ("ab", "abc"):
        source = catalogs.identifier("hive_metastore", "d", name)
        spark.sql(f"CREATE TABLE {source} USING parquet AS SELECT 1 AS id")
    monkeypatch.setattr(Catalogs, "of_session", lambda _: catalogs)
    admin_db = create_scratch_database(spark, "admin")
    query = DEFAULT_MAPPING_QUERY + "AND table_name RLIKE '^.{2}$'"
    options = ["--owner", "stewards", "--format", "orc", "--in-place", "file:"]
    options += ["--log-table", f"{admin_db}.log"]
    assert main(["take-over", f"{admin_db}.found", query, *options]) == 0

    assert {
        TableSpec.of(spark, f"{admin_db}.{name}").provider for name in ("found", "log")
    } == {"orc"}
    log_df = spark.table(f"{admin_db}.log").select("target_table", "batch_id", "status")
    assert_rows_equal(log_df, ("main.d.ab", 1, "DRY_RUN"), ("main.d.ab", 2, "SUCCESS"))


def test_reports_read_exported_catalog(spark, tmp_path):
    database = create_scratch_database(spark, "sales")
    spark.sql(
        f"CREATE TABLE {database}.t (id INT, p STRING) USING orc PARTITIONED BY (p)"
    )
    spark.sql(f"CREATE VIEW {database}.v AS SELECT id FROM {database}.t")
    assert main(["export", str(tmp_path), "--databases", database]) == 0

    def run_report(name: str):
        assert (
            main(["report", name, str(tmp_path), "--output", str(tmp_path / name)]) == 0
        )
        return spark.read.parquet(str(tmp_path / name))

    assert_rows_equal(
        run_report("view_dependencies"), (f"{database}.v", f"{database}.t")
    )
    assert run_report("table_ddl_profile").first()[:3] == (
        f"hive_metastore.{database}.t",
        "orc",
        "p",
    )
    assert run_report("column_inventory").count() == 3


def test_report_persists_only_explicitly_named_tables(spark, data_dir, table):
    databases_before = spark.catalog.listDatabases()
    report_args = [
        "report",
        "ownership_worklist",
        data_dir,
        "--set",
        "owner",
        "finance",
    ]
    assert main(report_args) == 0
    assert main([*report_args, "--set", "worklist_table", table]) == 0
    assert main([*report_args, "--set", "mistyped", "1"]) == EXIT_REFUSED
    assert spark.catalog.listDatabases() == databases_before
    assert spark.table(table).first().owner == "finance"


def test_follow_processes_available_input_files(spark, table, tmp_path):
    input_dir = str(tmp_path / "inbox")
    checkpoint_dir = str(tmp_path / "progress")
    create_df(spark, MIGRATION_LOG, make_log_row("c.d.t", "ERROR", 1)).write.parquet(
        input_dir
    )
    assert (
        main(["follow", "status", input_dir, table, "--checkpoint", checkpoint_dir])
        == 0
    )
    assert_rows_equal(spark.table(table).select("status"), ("ERROR",))


def test_land_ingests_jdbc_table_with_user_from_environment(spark, table, monkeypatch):
    url = "jdbc:derby:memory:command_line"
    spark.range(3).write.jdbc(f"{url};create=true", "reader.items")
    monkeypatch.setenv("REMOTE_USER", "reader")
    secret_args = ["--secret", "user", "REMOTE_USER"]
    assert main(["land", url, "items", table, "--split-on", "id", *secret_args]) == 0
    assert spark.table(table).count() == 3


@pytest.mark.parametrize(
    ("command", "names"), [([], ["migrate", "scan"]), (["report"], REPORTS)]
)
def test_help_lists_commands_and_reports(pytestconfig, command, names):
    arguments = [sys.executable, "-m", "tableferry", *command, "--help"]
    help_text = subprocess.check_output(arguments, cwd=pytestconfig.rootpath, text=True)
    assert all(name in help_text for name in names)
