"""DataFrame helpers shared by the operators: materialization, lookup joins and computed columns."""

from collections.abc import Callable, Iterator, Sequence
from contextlib import contextmanager

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    arrow_udf,
    coalesce,
    col,
    lit,
    make_valid_utf8,
    shiftrightunsigned,
    struct,
    xxhash64,
)
from pyspark.sql.types import StructType

from tableferry.functions.names import unique_name
from tableferry.session import changed_settings
from tableferry.sources.folders import OwnedFolder
from tableferry.sources.scratch import create_staging_folder, get_shared_folder

Materializer = Callable[[DataFrame], DataFrame]

# Shuffle files are never read again once a step is materialized, so delete them immediately.
_SHUFFLE_CLEANUP_CONF = {
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true"
}


def _write_and_reload(df: DataFrame, path: str) -> DataFrame:
    with changed_settings(df.sparkSession, _SHUFFLE_CLEANUP_CONF):
        df.write.mode("append").parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def materialize(df: DataFrame) -> DataFrame:
    """Compute ``df`` once and persist it to the shared folder, giving Spark its size statistics."""
    return _write_and_reload(df, create_staging_folder(df.sparkSession))


@contextmanager
def workspace(spark: SparkSession) -> Iterator[Materializer]:
    """Yield a function like :func:`materialize` whose output is deleted when the context exits."""
    folder = OwnedFolder(spark, get_shared_folder(spark), "work")
    try:
        yield lambda df: _write_and_reload(df, f"{folder.url}/{unique_name('step')}")
    finally:
        folder.remove()


def text_or_empty() -> Column:
    """Return the ``text`` column as valid UTF-8, replacing null with an empty string."""
    return coalesce(make_valid_utf8("text"), lit(""))


def _flatten_struct(df: DataFrame, struct_col: str) -> DataFrame:
    field_names = df.schema[struct_col].dataType.names
    return df.withColumns({name: col(struct_col)[name] for name in field_names}).drop(
        struct_col
    )


def with_lookup(df: DataFrame, lookup_df: DataFrame, **join_keys: Column) -> DataFrame:
    """Add the non-key columns of ``lookup_df`` to ``df`` with a null-safe left join.

    ``join_keys`` maps column names in ``lookup_df`` to expressions on ``df``. Unmatched rows get
    nulls. If ``lookup_df`` is materialized, Spark broadcasts it when it is small enough and
    otherwise splits skewed partitions.
    """
    key_col = unique_name("key")
    value_col = unique_name("found")
    value_fields = [name for name in lookup_df.columns if name not in join_keys]
    packed_df = lookup_df.select(
        struct(*join_keys).alias(key_col), struct(*value_fields).alias(value_col)
    )
    conditions = [
        value.eqNullSafe(col(key_col)[name]) for name, value in join_keys.items()
    ]
    return _flatten_struct(
        df.join(packed_df, conditions, "left").drop(key_col), value_col
    )


def with_computed_columns(
    df: DataFrame,
    input_col: Column,
    compute: Callable[[Iterator[pa.Array]], Iterator[Sequence]],
    schema: str,
) -> DataFrame:
    """Add the columns in ``schema`` by running ``compute`` on each task's ``input_col`` batches."""
    result_type = StructType.fromDDL(schema)
    result_col = unique_name("result")

    def compute_structs(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for columns in compute(batches):
            yield pa.StructArray.from_arrays(columns, result_type.names)

    # Mark the UDF nondeterministic so Spark does not re-evaluate it for a filter on its result.
    compute_udf = arrow_udf(compute_structs, result_type).asNondeterministic()
    return _flatten_struct(
        df.withColumn(result_col, compute_udf(input_col)), result_col
    )


def hash_to_uniform(*columns: Column | str) -> Column:
    """Hash the columns to a deterministic, uniformly distributed value in [0, 1)."""
    return shiftrightunsigned(xxhash64(*columns), 11) / float(1 << 53)
