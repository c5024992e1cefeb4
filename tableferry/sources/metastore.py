"""Read the inventory directly from a Hive metastore's backing database.

Catalog calls can only run on the driver. With read access to the backing database, the scan
becomes a join of five metastore tables, which the executors read in parallel.
"""

from pyspark.sql import DataFrame, SparkSession

from tableferry.operators.skew import skew_aware_join
from tableferry.sources.remote import Connection

# Parameter keys under which Spark stores the format and actual location of non-SerDe tables.
_PROVIDER_PARAMETER = "spark.sql.sources.provider"
_PATH_PARAMETER = "path"


def read_inventory(
    spark: SparkSession, metastore: Connection, splits: int = 8
) -> DataFrame:
    """Return one inventory row per table or view, equivalent to a ``DESCRIBE``-based scan."""

    def read_table(table: str, key: str) -> DataFrame:
        return metastore.read_table(spark, metastore.quote(table), key, splits)

    def read_parameter(table: str, key: str, name: str, alias: str) -> DataFrame:
        parameter_df = read_table(table, key).filter(f"PARAM_KEY = '{name}'")
        return parameter_df.selectExpr(key, f"PARAM_VALUE AS {alias}")

    storage_df = (
        read_table("SDS", "SD_ID")
        .join(
            read_parameter("SERDE_PARAMS", "SERDE_ID", _PATH_PARAMETER, "path"),
            "SERDE_ID",
            "left",
        )
        .select("SD_ID", "LOCATION", "path")
    )
    objects_df = (
        read_table("TBLS", "TBL_ID")
        .join(
            read_parameter("TABLE_PARAMS", "TBL_ID", _PROVIDER_PARAMETER, "format"),
            "TBL_ID",
            "left",
        )
        .join(storage_df, "SD_ID", "left")
        .selectExpr("*", "endswith(TBL_TYPE, 'VIEW') AS is_view")
    )
    location_expr = "coalesce(if(format IS NULL, NULL, path), LOCATION, '')"
    return skew_aware_join(
        objects_df, read_table("DBS", "DB_ID").select("DB_ID", "NAME"), "DB_ID"
    ).selectExpr(
        "NAME AS db_name",
        "TBL_NAME AS table_name",
        "if(is_view, 'VIEW', replace(TBL_TYPE, '_TABLE')) AS table_type",
        f"if(is_view, '', {location_expr}) AS table_location",
        "if(is_view, '', coalesce(format, 'hive')) AS table_provider",
        "'' AS error",
    )
