"""Tests for JDBC reads against an in-memory Derby database in the Spark session's JVM."""

import pytest
from pyspark.sql.functions import spark_partition_id
from tableferry.functions.names import unique_name
from tableferry.plans.migration import copy_database
from tableferry.plans.scan import scan_catalog
from tableferry.sources.catalogs import Catalogs
from tableferry.sources.remote import Connection
from tests.support import assert_rows_equal, to_multiset, get_executed_plan, create_df

# Dummy value; the test database does not require a password.
PASSWORD = "not-a-real-password"


def warehouse(df) -> Connection:
    name = unique_name("remote")
    df.write.jdbc(f"jdbc:derby:memory:{name};create=true", "app.items")
    credentials = {"user": "app", "password": PASSWORD}
    return Connection(
        name, f"jdbc:derby:memory:{name}", credentials=lambda: credentials
    )


@pytest.mark.parametrize(
    "keys",
    [
        [],
        [None],
        [5, 5, 5],
        [-(2**63) + 1, -7, -1, 0, None, 1, 2**63 - 1],
        range(-99, 99, 7),
    ],
)
def test_loads_each_row_exactly_once_for_any_key_distribution(spark, table, keys):
    source_df = create_df(
        spark, "id bigint, note string", *((key, f" é {key} ") for key in keys)
    )
    assert to_multiset(
        warehouse(source_df).land_table(spark, "items", table, "id", splits=4)
    ) == to_multiset(source_df)


def test_outlier_key_does_not_skew_partitions(spark):
    source_df = spark.range(2_000).selectExpr("if(id = 0, 1000000000000000, id) AS id")
    jdbc_df = warehouse(source_df).read_table(spark, "items", "id", splits=4)
    partition_sizes = to_multiset(jdbc_df.select(spark_partition_id())).values()
    assert len(partition_sizes) == 4 and max(partition_sizes) < 600


def test_filters_are_pushed_down_and_password_is_not_exposed(spark):
    connection = warehouse(spark.range(10))
    jdbc_df = connection.read_table(spark, "items", "id").filter("id > 7")
    assert_rows_equal(jdbc_df, (8,), (9,))
    assert "*GreaterThan(id,7)" in get_executed_plan(jdbc_df)

    connection.declare(spark)
    output = (
        repr(connection) + get_executed_plan(jdbc_df) + str(spark.sql("SET").collect())
    )
    assert PASSWORD not in output


def test_credentials_are_redacted_regardless_of_key_name(spark):
    secrets = {key: f"{PASSWORD}-{key}" for key in ("PWD", "pem_private_key", "a.b(c")}
    session = spark.newSession()
    Connection(
        "remote", "jdbc:derby:memory:unused", credentials=lambda: secrets
    ).declare(session)
    config_output = str(session.sql("SET").collect())
    assert "pem_private_key" in config_output and PASSWORD not in config_output


def test_string_only_table_is_read_in_parallel(spark):
    source_df = spark.range(200).selectExpr(
        "nullif(repeat('é ', int(id % 40)), 'é ') AS `the note`"
    )
    jdbc_df = warehouse(source_df).read_table(spark, "items", splits=4)
    assert (
        to_multiset(jdbc_df) == to_multiset(source_df)
        and len(to_multiset(jdbc_df.select(spark_partition_id()))) == 4
    )


def test_registered_jdbc_catalog_supports_scan_and_copy(spark, table):
    connection = warehouse(spark.range(3))
    connection.declare(spark)
    assert spark.table(f"{connection.name}.APP.ITEMS").count() == 3

    spark.sql(f"CREATE NAMESPACE {connection.name}.shop")
    spark.range(2).writeTo(f"{connection.name}.shop.sales").create()
    catalogs = Catalogs.of_session(spark)
    inventory_df = scan_catalog(catalogs, table, "first", connection.name, ["shop"])
    assert_rows_equal(
        inventory_df.select("db_name", "table_name", "error"), ("shop", "sales", "")
    )

    target = ("main", unique_name("shop"))
    log_df = copy_database(catalogs, (connection.name, "shop"), target, f"{table}_log")
    assert_rows_equal(log_df.select("status"), ("SUCCESS",))
    assert_rows_equal(spark.table(catalogs.identifier(*target, "sales")), (0,), (1,))
