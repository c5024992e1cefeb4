"""Atomic replacement of a Parquet table's data files, as required for merges.

New files are written to a sibling directory, then a single catalog update switches the table's
location, so an interruption never leaves it partially updated. The old directory is not deleted:
readers may still be using it, and this module does not own it. Concurrent writers are not supported.
"""

import logging
import re

from pyspark.sql import DataFrame

from tableferry.errors import MigrationError
from tableferry.functions.names import quote_name, quote_text, unique_name
from tableferry.sources.table_specs import TableSpec

_VERSION_SUFFIX = re.compile(r"(__version_[0-9a-f]+)?/*\Z")

logger = logging.getLogger(__name__)


def swap_table_contents(df: DataFrame, table: str) -> str:
    """Atomically replace the table's contents with ``df`` and return the previous location.

    ``df`` may read from the table being replaced.
    """
    spark = df.sparkSession
    spec = TableSpec.of(spark, table)
    if spec.provider != "parquet" or spec.partition_columns or spec.buckets:
        raise MigrationError(
            f"{table} is not a Parquet table without partitions and buckets"
        )
    new_location = f"{_VERSION_SUFFIX.sub('', spec.location)}__{unique_name('version')}"
    df.select(*map(quote_name, spec.schema.names)).write.parquet(new_location)
    spark.sql(f"ALTER TABLE {table} SET LOCATION {quote_text(new_location)}")
    spark.catalog.refreshTable(table)
    logger.info("%s no longer uses the folder %s", table, spec.location)
    return spec.location
