"""Helpers for running per-object catalog calls with bounded driver memory.

Spark only allows catalog access from the driver, so these calls cannot run in tasks. Work items
are streamed to the driver in chunks instead, and the results are streamed back to storage.
"""

import time
from collections.abc import Callable, Iterable, Sequence
from itertools import batched, chain

import pyarrow as pa
from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from tableferry.errors import MigrationError
from tableferry.sources.scratch import create_staging_folder

# Exceptions handled per object. A lost session or a programming error fails the whole job instead.
OBJECT_FAILURES = (PySparkException, Py4JJavaError, MigrationError)

ROWS_PER_WRITE = 100_000
SECONDS_BETWEEN_WRITES = 60


def create_local_dataframe(
    spark: SparkSession, rows: Sequence[dict], schema: StructType
) -> DataFrame:
    """Create a DataFrame from driver-side rows, using Arrow to avoid starting Python workers."""
    return spark.createDataFrame(
        pa.Table.from_pylist(rows, to_arrow_schema(schema)), schema
    )


def write_in_chunks(
    spark: SparkSession,
    rows: Iterable[dict],
    schema: StructType,
    write: Callable[[DataFrame], None],
) -> None:
    """Buffer rows and flush them to ``write`` in chunks. The remainder is flushed even on error."""
    buffer: list[dict] = []
    last_flush_time = time.monotonic()
    try:
        for row in rows:
            buffer.append(row)
            is_flush_due = time.monotonic() - last_flush_time > SECONDS_BETWEEN_WRITES
            if is_flush_due or len(buffer) >= ROWS_PER_WRITE:
                chunk, buffer = buffer, []
                write(create_local_dataframe(spark, chunk, schema).coalesce(1))
                last_flush_time = time.monotonic()
    finally:
        if buffer:
            write(create_local_dataframe(spark, buffer, schema).coalesce(1))


def create_chunked_dataframe(
    spark: SparkSession, rows: Iterable[dict], schema: StructType
) -> DataFrame:
    """Create a DataFrame of any size, staging the rows in shared storage if they fill a chunk."""
    chunks = batched(rows, ROWS_PER_WRITE)
    first_chunk = next(chunks, [])
    if len(first_chunk) < ROWS_PER_WRITE:
        return create_local_dataframe(spark, first_chunk, schema)
    folder = create_staging_folder(spark)
    for chunk in chain([first_chunk], chunks):
        create_local_dataframe(spark, chunk, schema).write.mode("append").parquet(
            folder
        )
    return spark.read.schema(schema).parquet(folder)
