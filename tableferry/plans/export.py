"""Export live catalog metadata to the datasets that the reports read."""

from collections.abc import Sequence

from pyspark.sql import DataFrame

from tableferry.functions.names import dotted, qualify_with_source_catalog
from tableferry.operators.descriptions import OBJECT_KEYS, get_listed_objects
from tableferry.operators.inventory import build_scan_inventory
from tableferry.operators.mapping import SERDE_PROVIDER, is_view
from tableferry.operators.view_text import qualify_tables
from tableferry.sources.catalog_reader import (
    describe_objects,
    fetch_definitions,
    list_objects,
)
from tableferry.sources.catalogs import Catalogs
from tableferry.sources.datasets import dataset_path, read_dataset


def export_catalog(
    catalogs: Catalogs, data_dir: str, databases: Sequence[str] = ()
) -> None:
    """Write the source catalog's listing, descriptions, inventory and definitions to ``data_dir``.

    The catalog is queried once, after which any number of reports can run offline. None of the five
    datasets may already exist.
    """

    def write_and_reload(name: str, df: DataFrame) -> DataFrame:
        df.write.parquet(dataset_path(data_dir, name))
        return read_dataset(catalogs.spark, data_dir, name)

    listing = write_and_reload(
        "object_listing", list_objects(catalogs, databases=databases)
    )
    describe_rows = write_and_reload(
        "describe_rows", describe_objects(catalogs, get_listed_objects(listing))
    )
    inventory = write_and_reload(
        "scan_inventory", build_scan_inventory(listing, describe_rows)
    ).filter("error = ''")

    objects = inventory.withColumn("object_name", dotted(*OBJECT_KEYS))
    objects = objects.selectExpr(
        "*", f"table_provider = '{SERDE_PROVIDER}' AS is_serde"
    )
    views = fetch_definitions(catalogs, objects.filter(is_view()))
    tables = fetch_definitions(catalogs, objects.filter(~is_view()))
    views = qualify_tables(views.withColumnRenamed("object_name", "view_name"))
    write_and_reload("view_defs", views.select("view_name", "ddl"))
    source_name = qualify_with_source_catalog("object_name").alias("source_name")
    write_and_reload("table_defs", tables.select(source_name, "ddl"))
