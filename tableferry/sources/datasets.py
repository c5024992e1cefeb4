"""Batch and streaming readers for the named Parquet datasets in a data directory."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from tableferry import schemas

DECLARED_SCHEMAS = {
    "object_listing": schemas.OBJECT_LISTING,
    "describe_rows": schemas.DESCRIBE_ROWS,
    "scan_inventory": schemas.INVENTORY,
    "table_mapping": schemas.MAPPING,
    "table_defs": schemas.TABLE_DEFS,
    "view_defs": schemas.VIEW_DEFS,
    "migration_log": schemas.MIGRATION_LOG,
    "target_objects": schemas.TARGET_OBJECTS,
    "storage_roots": schemas.STORAGE_ROOTS,
    "payload_rows": schemas.PAYLOAD,
    "payload_copy": schemas.PAYLOAD,
}


def dataset_path(data_dir: str, name: str) -> str:
    return f"{data_dir}/{name}.parquet"


def read_dataset(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read ``<data_dir>/<name>.parquet``, with its declared schema if it has one."""
    reader = spark.read
    if name in DECLARED_SCHEMAS:
        reader = reader.schema(DECLARED_SCHEMAS[name])
    return reader.parquet(dataset_path(data_dir, name))


def read_datasets(spark: SparkSession, data_dir: str, *names: str) -> list[DataFrame]:
    return [read_dataset(spark, data_dir, name) for name in names]


def read_parquet_stream(
    spark: SparkSession,
    folder: str,
    schema: StructType,
    max_files_per_trigger: int | None = None,
) -> DataFrame:
    """Stream the Parquet files that arrive in ``folder`` or its subfolders."""
    reader = spark.readStream.schema(schema).option("recursiveFileLookup", True)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(folder)
