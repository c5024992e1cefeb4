"""Tests for SerDe tables in a real Hive metastore, which is embedded and needs its own process."""

import multiprocessing
import os
from concurrent.futures import ProcessPoolExecutor

from tableferry.operators.mapping import Policy, build_same_name_mapping
from tableferry.plans.migration import migrate
from tableferry.plans.scan import scan_catalog
from tableferry.session import build_session
from tableferry.sources.catalogs import Catalogs
from tableferry.sources.metastore import read_inventory
from tableferry.sources.remote import Connection
from tableferry.sources.table_specs import TableSpec
from tests.support import to_multiset

DELIMITED_TABLE_DDL = (
    "(id INT, note STRING) PARTITIONED BY (site STRING) "
    "ROW FORMAT DELIMITED FIELDS TERMINATED BY '|' NULL DEFINED AS '\\\\X'"
)


def migrate_twice(folder: str) -> tuple[list, dict, list]:
    """Migrate a small metastore twice. Return the log, target summaries, and catalog and JDBC scans."""
    os.chdir(folder)
    spark_conf = {
        "spark.sql.catalogImplementation": "hive",
        "spark.hadoop.javax.jdo.option.ConnectionURL": "jdbc:derby:memory:metastore;create=true",
        "spark.hadoop.hive.exec.dynamic.partition.mode": "nonstrict",
        "spark.sql.shuffle.partitions": "2",
        "spark.sql.codegen.wholeStage": "false",
    }
    spark = build_session("local[2]", spark_conf)
    spark.sql("CREATE DATABASE legacy")
    spark.sql(
        f"CREATE EXTERNAL TABLE legacy.outside {DELIMITED_TABLE_DDL} LOCATION '{folder}/outside'"
    )
    for name in ("staying", "moving"):
        spark.sql(f"CREATE TABLE legacy.{name} {DELIMITED_TABLE_DDL}")
    for name in ("outside", "staying", "moving"):
        spark.sql(
            f"INSERT INTO legacy.{name} VALUES (1, 'X', '007'), (2, NULL, 'east/2')"
        )
    union_sql = "SELECT * FROM legacy.outside UNION SELECT * FROM legacy.moving"
    spark.sql(f"CREATE VIEW legacy.both AS {union_sql}")

    catalogs = Catalogs.of_session(spark)
    mapping_df = build_same_name_mapping(
        scan_catalog(catalogs, "admin.scan", "first"), "main"
    )
    policy = Policy(
        (f"file:{folder}/spark-warehouse/legacy.db/staying",), convert_others=True
    )
    for _ in range(2):
        migrate(
            mapping_df,
            owner="stewards",
            log_table="admin.log",
            dry_run=False,
            policy=policy,
        )

    def summarize_target(name: str) -> tuple:
        source = f"legacy.{name}"
        target = f"main__legacy.{name}"
        rows_match = to_multiset(spark.table(target)) == to_multiset(
            spark.table(source)
        )
        if name == "both":
            return (rows_match,)
        spec = TableSpec.of(spark, target)
        return rows_match, spec.kind, spec.provider

    log = [(row.status, row.description) for row in spark.table("admin.log").collect()]
    if any(status != "SUCCESS" for status, _ in log):
        return log, {}, []
    metastore = Connection("metastore", "jdbc:derby:memory:metastore")
    scans = scan_catalog(catalogs, "admin.rescan", "second"), read_inventory(
        spark, metastore, 1
    )
    targets = {
        name: summarize_target(name)
        for name in ("outside", "staying", "moving", "both")
    }
    return (
        log,
        targets,
        [to_multiset(scan_df.filter("table_name <> 'rescan'")) for scan_df in scans],
    )


def test_serde_tables_are_recreated_or_converted(tmp_path):
    with ProcessPoolExecutor(1, multiprocessing.get_context("spawn")) as executor:
        log, targets, scans = executor.submit(migrate_twice, str(tmp_path)).result(
            timeout=600
        )
    assert [description for status, description in log if status != "SUCCESS"] == []
    assert len(log) == 8
    assert scans[0] == scans[1]
    assert targets == {
        "outside": (True, "EXTERNAL", "hive"),
        "staying": (True, "EXTERNAL", "hive"),
        "moving": (True, "MANAGED", "parquet"),
        "both": (True,),
    }
