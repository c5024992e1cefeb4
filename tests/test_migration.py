"""Tests for migrations and dry runs against live catalogs."""

import shutil
from functools import partial

import pytest
from pyspark.sql import DataFrame

from tableferry.errors import (
    CircularViewDependencyError,
    InvalidMappingError,
    MigrationError,
)
from tableferry.operators.mapping import Policy
from tableferry.plans import work_list
from tableferry.plans.attempt import StepAttempt
from tableferry.plans.migration import copy_database, is_dry_run, migrate
from tableferry.schemas import MAPPING, MIGRATION_LOG
from tableferry.sources.catalog_reader import list_databases
from tableferry.sources.catalogs import Catalogs
from tableferry.sources.scratch import allocate_scratch_table_name
from tableferry.sources.table_specs import TableSpec
from tests.support import assert_rows_equal, to_multiset, create_df, move

SOURCE_ROWS_SQL = """
    SELECT * FROM VALUES (1, ' a|b ', '007'), (1, ' a|b ', '007'), (2, '', 'east/2'),
    (3, NULL, NULL) AS t(id, note, site)
"""
CSV_OPTIONS = r"""(
    sep '|', nullValue '\\N', ignoreLeadingWhiteSpace 'false', ignoreTrailingWhiteSpace 'false'
)"""

managed_move = partial(move, kind="MANAGED", provider="delta")
view = partial(move, kind="VIEW", provider=None, location=None)


class MigrationSandbox:
    """An isolated test environment with a source database ``d`` and a migration log table."""

    def __init__(self, catalogs: Catalogs):
        self.catalogs = catalogs
        self.spark = catalogs.spark
        self.log_table = allocate_scratch_table_name(self.spark, "log")
        catalogs.create_database("hive_metastore", "d")
        self.old = catalogs.identifier("hive_metastore", "d")
        self.new = catalogs.identifier("main", "d")

    def sql(self, statement: str) -> DataFrame:
        """Run SQL, replacing ``OLD.`` and ``NEW.`` with the source and target database prefixes."""
        resolved_sql = statement.replace("OLD.", f"{self.old}.").replace(
            "NEW.", f"{self.new}."
        )
        return self.spark.sql(resolved_sql)

    def migrate(self, *mapping_rows: dict, **options: object) -> DataFrame:
        defaults = {"owner": "stewards", "log_table": self.log_table, "dry_run": False}
        mapping_df = create_df(self.spark, MAPPING, *mapping_rows)
        return migrate(mapping_df, catalogs=self.catalogs, **(defaults | options))

    def statuses(self, *mapping_rows: dict, **options: object) -> dict[str, str]:
        log_rows = self.migrate(*mapping_rows, **options).collect()
        return {row.target_table.rpartition(".")[2]: row.status for row in log_rows}

    def specs(self, name: str) -> tuple[TableSpec, TableSpec]:
        return tuple(
            TableSpec.of(self.spark, f"{database}.{name}")
            for database in (self.old, self.new)
        )

    def assert_same_rows(self, *names: str) -> None:
        for name in names:
            assert to_multiset(self.sql(f"TABLE NEW.{name}")) == to_multiset(
                self.sql(f"TABLE OLD.{name}")
            ), name


@pytest.fixture
def estate(catalogs) -> MigrationSandbox:
    return MigrationSandbox(catalogs)


@pytest.mark.parametrize(
    ("flag", "dry"),
    [(False, False), ("FALSE", False), (True, True), ("no", True), (None, True)],
)
def test_dry_run_is_enabled_unless_flag_is_false(flag, dry):
    assert is_dry_run(flag) == dry


def test_mixed_batch_migrates_valid_objects_and_logs_all_outcomes(
    estate, table, tmp_path
):
    external_clauses = f"USING orc PARTITIONED BY (site) LOCATION '{tmp_path}'"
    estate.sql(f"CREATE TABLE OLD.ext {external_clauses} AS {SOURCE_ROWS_SQL}")
    estate.sql(f"CREATE TABLE OLD.own USING parquet AS {SOURCE_ROWS_SQL}")
    estate.sql(f"CREATE TABLE OLD.refused USING json AS {SOURCE_ROWS_SQL}")
    union_sql = "SELECT id FROM OLD.ext UNION ALL SELECT id FROM OLD.own"
    estate.sql(f"CREATE VIEW OLD.z (k) COMMENT 'as select' AS {union_sql}")
    estate.sql("CREATE VIEW OLD.a AS SELECT sum(k) AS total FROM OLD.z")
    estate.sql("CREATE VIEW OLD.broken AS SELECT * FROM OLD.refused")

    log_df = estate.migrate(
        view("d.a"),
        view("d.z", "other.e.renamed"),
        view("d.broken"),
        view("d.no_view"),
        managed_move("d.own"),
        managed_move("D. Own"),
        managed_move("d.refused", provider="json"),
        managed_move("d.unrouted", location=None),
        move("d.ext"),
        move("d.no_table"),
        move("d.nameless", "main.d. "),
        worklist_table=table,
    )

    failed_names = ("broken", "no_view", "refused", "no_table", " ")
    assert_rows_equal(
        log_df.select("target_table", "status"),
        ("other.e.renamed", "SUCCESS"),
        *((f"main.d.{name}", "SUCCESS") for name in ("a", "own", "ext")),
        *((f"main.d.{name}", "ERROR") for name in failed_names),
    )
    assert log_df.schema == MIGRATION_LOG
    assert len(to_multiset(log_df.select("batch_id", "execution_time", "dry_run"))) == 1
    assert len(log_df.inputFiles()) == 1
    worklist_df = estate.spark.table(table)
    assert to_multiset(worklist_df) == to_multiset(
        log_df.selectExpr("target_table", "status", "'stewards'")
    )
    estate.assert_same_rows("ext", "own", "a")

    for source in ("VIEW OLD.a", "VIEW OLD.z", "TABLE OLD.own", "TABLE OLD.ext"):
        estate.sql(f"DROP {source}")
    assert_rows_equal(estate.sql("TABLE NEW.a"), (14,))


def test_unqualified_view_references_are_rewritten_to_targets(estate):
    estate.sql(f"USE {estate.old}")
    try:
        estate.sql(f"CREATE TABLE t USING parquet AS {SOURCE_ROWS_SQL}")
        estate.sql("CREATE VIEW z AS SELECT id AS `the id` FROM t")
        estate.sql("CREATE VIEW a AS SELECT count(`the id`) AS n FROM z")
        statuses = estate.statuses(
            managed_move("d.t", "main.d.u"), view("d.a"), view("d.z")
        )
    finally:
        estate.sql("USE default")
    assert statuses == dict.fromkeys("uaz", "SUCCESS")
    estate.sql(f"DROP DATABASE {estate.old} CASCADE")
    assert_rows_equal(estate.sql("TABLE NEW.a"), (4,))


EDGE_CASE_VIEWS = {
    "whole": "TABLE t",
    "named": "SELECT id FROM IDENTIFIER('t')",
    "nested": "SELECT id FROM /* a /* b */ it's */ t WHERE note <> r'\\' AND id IN (TABLE one)",
    "inner": "SELECT substr((SELECT max(site) FROM t), 1, 4) s, trim((SELECT 'x' FROM one)) x",
    "lateral": "SELECT k, v FROM t LATERAL VIEW explode(map(id, note)) e AS k, v",
    "shadow": "WITH t AS (SELECT id + 1 AS id FROM t) SELECT id FROM t",
    "frames": "SELECT max(id) OVER a x, max(id) OVER b y FROM t WINDOW a AS (), b AS (ORDER BY id)",
    "listed": "SELECT n FROM VALUES (1), (NULL), (2) AS v(n), one",
}


def test_migrated_views_remain_queryable_after_sources_are_dropped(estate):
    estate.sql(f"USE {estate.old}")
    try:
        estate.sql(f"CREATE TABLE t USING parquet AS {SOURCE_ROWS_SQL}")
        estate.sql("CREATE VIEW one AS SELECT 1 AS id")
        for name, query in EDGE_CASE_VIEWS.items():
            estate.sql(f"CREATE VIEW `{name}` AS {query}")
        estate.sql(
            "CREATE VIEW built AS SELECT (SELECT max(id) FROM IDENTIFIER('OLD.' || 't')) n"
        )
    finally:
        estate.sql("USE default")
    expected = {
        name: to_multiset(estate.sql(f"TABLE OLD.`{name}`"))
        for name in ("one", *EDGE_CASE_VIEWS)
    }

    log_df = estate.migrate(
        managed_move("d.t"), *(view(f"d.{name}") for name in ("built", *expected))
    )
    errors = dict(
        log_df.filter("status = 'ERROR'")
        .select("target_table", "description")
        .collect()
    )
    assert "read the source" in errors.pop("main.d.built") and not errors, errors
    estate.sql(f"DROP DATABASE {estate.old} CASCADE")
    assert {
        name: to_multiset(estate.sql(f"TABLE NEW.`{name}`")) for name in expected
    } == expected
    assert not estate.spark.catalog.tableExists(f"{estate.new}.built")


def test_views_fail_on_unmigrated_dependency_even_if_its_target_exists(
    estate, tmp_path
):
    estate.catalogs.create_database("main", "d")
    for name in ("refused", "unrouted"):
        estate.sql(
            f"CREATE TABLE OLD.{name} (id INT) USING parquet LOCATION '{tmp_path}'"
        )
        estate.sql(f"CREATE TABLE NEW.{name} (id INT) USING parquet")
    for name, dependency in {"a": "refused", "b": "a", "c": "unrouted"}.items():
        estate.sql(f"CREATE VIEW OLD.{name} AS SELECT id FROM OLD.{dependency}")
    estate.sql("CREATE VIEW NEW.a AS SELECT 0 AS id")
    views = (view(f"d.{name}") for name in "abc")
    statuses = estate.statuses(
        move("d.refused"), managed_move("d.unrouted", location=None), *views
    )
    assert statuses == dict.fromkeys(("refused", *"abc"), "ERROR")
    assert_rows_equal(
        estate.sql(f"SHOW VIEWS IN {estate.new}").select("viewName"), ("a",)
    )


def test_registers_partitions_with_non_string_types(estate, tmp_path):
    values_sql = "VALUES (1, 7, DATE '2025-01-02', TIMESTAMP '2025-01-02 03:04'), (2, NULL, NULL, NULL)"
    estate.sql(
        f"CREATE TABLE OLD.t USING parquet PARTITIONED BY (n, `The Day`, at) LOCATION '{tmp_path}' "
        f"AS SELECT * FROM {values_sql} AS t(Location, n, `The Day`, at)"
    )
    assert estate.statuses(move("d.t")) == {"t": "SUCCESS"}
    estate.assert_same_rows("t")


@pytest.mark.parametrize("provider", ["csv", "hive"])
def test_in_place_migration_preserves_options_and_exact_partitions(
    estate, tmp_path, provider
):
    estate.sql(
        f"CREATE TABLE OLD.t USING csv OPTIONS {CSV_OPTIONS} PARTITIONED BY (site) "
        f"LOCATION '{tmp_path}/the table' COMMENT \"it's\" AS {SOURCE_ROWS_SQL}"
    )
    estate.sql("ALTER TABLE OLD.t DROP PARTITION (site = '007')")
    estate.sql(
        f"ALTER TABLE OLD.t ADD PARTITION (site = 'far=1') LOCATION '{tmp_path}/far'"
    )
    estate.sql(
        f"ALTER TABLE OLD.t PARTITION (site = 'east/2') SET LOCATION '{tmp_path}/moved'"
    )
    estate.sql("INSERT INTO OLD.t VALUES (9, 'N', 'far=1'), (8, 'current', 'east/2')")

    assert estate.statuses(move("d.t", provider=provider)) == {"t": "SUCCESS"}
    estate.assert_same_rows("t")
    source_spec, target_spec = estate.specs("t")
    assert target_spec == source_spec


def test_copy_preserves_table_definition_and_conversion_changes_only_format(estate):
    estate.sql(
        "CREATE TABLE OLD.t (id INT COMMENT 'key', `the note` VARCHAR(9), "
        "deep MAP<STRING, STRUCT<`a b`: INT>>, site STRING) USING orc PARTITIONED BY (site) "
        "CLUSTERED BY (id) SORTED BY (id) INTO 2 BUCKETS COMMENT \"it's\" TBLPROPERTIES (tier 'a')"
    )
    estate.sql(
        f"INSERT INTO OLD.t SELECT id, note, map('k', struct(id)), site FROM ({SOURCE_ROWS_SQL})"
    )
    estate.sql(
        f"CREATE TABLE OLD.text USING csv OPTIONS {CSV_OPTIONS} AS {SOURCE_ROWS_SQL}"
    )

    mapping_rows = managed_move("d.t"), managed_move("d.text", provider="csv")
    assert set(
        estate.statuses(*mapping_rows, policy=Policy(convert_others=True)).values()
    ) == {"SUCCESS"}
    estate.assert_same_rows("t", "text")
    source_spec, target_spec = estate.specs("t")
    assert (
        target_spec.as_managed() == source_spec.as_managed()
        and target_spec.location != source_spec.location
    )
    assert estate.specs("text")[1].provider == "parquet"


def test_rerun_replaces_copy_on_success_and_preserves_it_on_failure(estate):
    estate.sql(
        f"CREATE TABLE OLD.t USING parquet PARTITIONED BY (site) AS {SOURCE_ROWS_SQL}"
    )
    estate.migrate(managed_move("d.t"))
    estate.sql("INSERT OVERWRITE OLD.t VALUES (7, 'new', '007'), (8, 'new', '50%')")
    assert estate.statuses(managed_move("d.t")) == {"t": "SUCCESS"}
    estate.assert_same_rows("t")

    # Add an invalid Parquet file so that reading the source fails.
    source_dir = estate.specs("t")[0].location.removeprefix("file:")
    shutil.copy(__file__, f"{source_dir}/site=007/broken.parquet")
    assert set(
        estate.statuses(managed_move("d.t"), managed_move("d.t", "main.d.u")).values()
    ) == {"ERROR"}
    assert_rows_equal(estate.sql("TABLE NEW.t"), (7, "new", "007"), (8, "new", "50%"))
    assert_rows_equal(
        estate.sql(f"SHOW TABLES IN {estate.new}").select("tableName"), ("t",)
    )


def test_registration_does_not_replace_managed_table(estate, tmp_path):
    estate.sql(f"CREATE TABLE OLD.t (id INT) USING parquet LOCATION '{tmp_path}'")
    estate.catalogs.create_database("main", "d")
    estate.sql("CREATE TABLE NEW.t USING parquet AS SELECT 'made by hand' AS note")
    assert estate.statuses(move("d.t")) == {"t": "ERROR"}
    assert_rows_equal(estate.sql("TABLE NEW.t"), ("made by hand",))


def test_interrupted_run_logs_completed_steps_and_resume_skips_them(
    estate, monkeypatch
):
    original_run = StepAttempt.run
    attempted_tables = []

    def interrupt_second_attempt(attempt: StepAttempt) -> dict:
        attempted_tables.append(attempt.step.target_table)
        if attempted_tables == ["a", "b"]:
            raise InterruptedError
        return original_run(attempt)

    monkeypatch.setattr(StepAttempt, "run", interrupt_second_attempt)
    for name in "ab":
        estate.sql(f"CREATE TABLE OLD.{name} USING parquet AS {SOURCE_ROWS_SQL}")
    with pytest.raises(InterruptedError):
        estate.migrate(managed_move("d.a"), managed_move("d.b"), workers=1)

    estate.migrate(managed_move("d.a"), managed_move("d.b"), resume=True)
    assert attempted_tables == ["a", "b", "b"]
    log_df = estate.spark.table(estate.log_table).select(
        "target_table", "status", "batch_id"
    )
    assert_rows_equal(log_df, ("main.d.a", "SUCCESS", 1), ("main.d.b", "SUCCESS", 2))


def test_dry_run_checks_live_catalogs_without_modifying_targets(estate, table):
    for name in ("fine", "taken", "lost", "serde"):
        estate.sql(f"CREATE TABLE OLD.{name} (id INT) USING parquet")
    estate.catalogs.create_database("main", "d")
    estate.sql("CREATE VIEW NEW.taken AS SELECT 1 AS id")
    statuses = estate.statuses(
        move("d.fine"),
        move("d.taken"),
        move("d.lost", location=""),
        move("d.absent"),
        move("d.serde", provider="hive"),
        managed_move("d.copied"),
        move("d.forbidden", "hive_metastore.d.x"),
        dry_run="perhaps",
        quarantine_table=table,
    )
    assert statuses == {
        "fine": "DRY_RUN",
        "taken": "TARGET_CONFLICT",
        "lost": "NO_LOCATION",
        "absent": "SOURCE_MISSING",
        "serde": "",
    }
    assert_rows_equal(estate.spark.table(table).select("reason"), ("RESERVED_TARGET",))
    assert_rows_equal(
        estate.sql(f"SHOW TABLES IN {estate.new}").select("tableName"), ("taken",)
    )


def test_validation_errors_are_raised_before_any_write(estate, monkeypatch):
    # Spark does not allow circular views, so stub their definitions.
    ddl_rows = [
        (f"d.{name}", f"CREATE VIEW {name} AS FROM {estate.old}.{dependency}")
        for name, dependency in ("ab", "ba")
    ]
    schema = "object_name string, ddl string, namespace string, error string"
    definitions_df = create_df(estate.spark, schema, *ddl_rows)
    monkeypatch.setattr(work_list, "fetch_definitions", lambda *_: definitions_df)

    with pytest.raises(CircularViewDependencyError):
        estate.migrate(move("d.t"), view("d.a"), view("d.b"))
    with pytest.raises(InvalidMappingError):
        estate.migrate(move("d.t"), move("d.u", "hive_metastore.d.v"))
    with pytest.raises(MigrationError, match="own"):
        estate.migrate(move("d.t"), owner=" ")
    assert not estate.spark.catalog.tableExists(estate.log_table)
    assert list_databases(estate.catalogs, "main") == []


def test_rejects_source_catalog_alias_as_target(spark, table):
    mapping_df = create_df(
        spark, MAPPING, managed_move("d.t", " Spark_Catalog.d.precious")
    )
    with pytest.raises(InvalidMappingError, match="RESERVED_TARGET"):
        migrate(mapping_df, owner="stewards", log_table=table, dry_run=False)


def test_copy_database_copies_tables_and_skips_views(estate, tmp_path):
    estate.sql(
        f"CREATE TABLE OLD.a USING json LOCATION '{tmp_path}' AS {SOURCE_ROWS_SQL}"
    )
    estate.sql("CREATE TABLE OLD.b USING parquet AS SELECT array(1.5, NULL) AS xs")
    estate.sql("CREATE VIEW OLD.v AS SELECT 1 AS id")
    databases = ("hive_metastore", "d"), ("main", "d")
    log_df = copy_database(estate.catalogs, *databases, estate.log_table)
    assert_rows_equal(log_df.select("status"), ("SUCCESS",), ("SUCCESS",))
    estate.assert_same_rows("a", "b")
    assert estate.specs("a")[1].kind == "MANAGED"
