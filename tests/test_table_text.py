"""Tests for parsing DDL and renaming tables. All statements, valid or malformed, are synthetic."""

from pyspark.sql.functions import col, lit

from tableferry.functions.table_text import rename_table_in_ddl, table_clauses
from tests.support import create_df

RENAME_CASES = {
    "CREATE TABLE s.t (a INT) COMMENT 's.t'\n": "CREATE TABLE c.$1.\\u (a INT) COMMENT 's.t'\n",
    "create external\ttable if not exists `h`.`s.x`.`a``b`(a INT)": (
        "create external\ttable if not exists c.$1.\\u(a INT)"
    ),
    " CREATE TABLE iffy USING csv": " CREATE TABLE c.$1.\\u USING csv",
    "CREATE TABLE a.b.c.d (a INT)": None,
    "CREATE TABLES s.t": None,
    "CREATE VIEW s.t AS SELECT 'CREATE TABLE x'": None,
    "": None,
    None: None,
}


def make_expected_clauses(
    table_format="", partition_columns="", num_buckets=0, location=""
) -> tuple:
    return table_format, partition_columns, num_buckets, location


# Each key is the DDL that follows "CREATE TABLE t".
CLAUSE_CASES = {
    "(a INT)": make_expected_clauses(),
    "LIKE db.using USING csv": make_expected_clauses("csv"),
    "(location STRING COMMENT 'USING x', `using` INT) using DELTA": make_expected_clauses(
        "delta"
    ),
    "PARTITIONED  BY(`A b` DECIMAL(9,2) COMMENT 'x, y', D) STORED AS x": make_expected_clauses(
        "hive", "a b,d"
    ),
    "CLUSTERED BY (a, b) into 16 buckets LOCATION 'it\\'s'": make_expected_clauses(
        "", "", 16, "it\\'s"
    ),
    "(a INT DEFAULT f(g(h(1, 2))), b using x) /* USING y */ ROW FORMAT DELIMITED": make_expected_clauses(
        "hive"
    ),
    "-- LOCATION 'no'\nLOCATION\n\"yes\" TBLPROPERTIES (location 'no')": make_expected_clauses(
        location="yes"
    ),
}


def apply_to_ddl(spark, statements, transform) -> dict:
    ddl_df = create_df(spark, "ddl string", *((ddl,) for ddl in statements))
    return dict(ddl_df.select("ddl", transform(col("ddl"))).collect())


def test_rename_replaces_only_table_name_in_header(spark):
    assert (
        apply_to_ddl(
            spark, RENAME_CASES, lambda ddl: rename_table_in_ddl(ddl, lit("c.$1.\\u"))
        )
        == RENAME_CASES
    )


def test_clauses_are_parsed_only_outside_parentheses_strings_and_comments(spark):
    expected = {
        f"CREATE TABLE t {ddl_suffix}": clauses
        for ddl_suffix, clauses in CLAUSE_CASES.items()
    }
    expected |= dict.fromkeys([None, "", "SHOW CREATE TABLE t USING csv"])
    assert apply_to_ddl(spark, expected, table_clauses) == expected


def test_parses_clauses_of_very_wide_table(spark):
    column_defs = ", ".join(f"c{i} DECIMAL(9,2) COMMENT 'n'" for i in range(30_000))
    statement = f"CREATE TABLE t ({column_defs}) USING orc PARTITIONED BY (c1)"
    assert apply_to_ddl(spark, [statement], table_clauses)[statement] == (
        "orc",
        "c1",
        0,
        "",
    )
