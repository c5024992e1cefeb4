"""Intermediate results, kept in the shared folder named by ``spark.checkpoint.dir``.

Nothing is kept on an executor's own disk, so losing an executor loses no intermediate result.
"""

import tempfile
from collections.abc import Callable, Iterator
from contextlib import ExitStack, contextmanager

from pyspark.sql import Column, DataFrame, Observation, SparkSession

from tableferry.errors import MigrationError
from tableferry.functions.names import quote_text, unique_name
from tableferry.sources.folders import OwnedFolder

SHARED_FOLDER_SETTING = "spark.checkpoint.dir"

_cleanup_stacks: list[ExitStack] = []


def get_shared_folder(spark: SparkSession) -> str:
    """Return the folder shared by all executors. It must be configured except in local mode."""
    sc = spark.sparkContext
    folder = spark.conf.get(SHARED_FOLDER_SETTING, None) or sc.getCheckpointDir()
    if not folder:
        if sc.master.partition("[")[0] != "local":
            raise MigrationError(
                f"Set {SHARED_FOLDER_SETTING} to a folder shared by all executors"
            )
        folder = tempfile.mkdtemp(prefix="tableferry-")
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(folder)
    return folder.rstrip("/")


@contextmanager
def disposable_scratch() -> Iterator[None]:
    """On exit, delete the scratch databases and staging folders created within this context.

    Cleanup covers all threads, so results must be written or displayed before exit. Scratch data
    created outside this context is retained, since a DataFrame may still depend on it.
    """
    with ExitStack() as stack:
        _cleanup_stacks.append(stack)
        stack.callback(_cleanup_stacks.pop)
        yield


def _register_cleanup(cleanup: Callable[[], object]) -> None:
    if _cleanup_stacks:
        _cleanup_stacks[-1].callback(cleanup)


def generate_scratch_path(spark: SparkSession, label: str) -> str:
    """Return a unique, unused path under the shared folder."""
    return f"{get_shared_folder(spark)}/{unique_name(label)}"


def create_staging_folder(spark: SparkSession) -> str:
    """Create an empty folder for an intermediate result and return its path."""
    folder = OwnedFolder(spark, get_shared_folder(spark), "spool")
    _register_cleanup(folder.remove)
    return folder.url


def create_scratch_database(spark: SparkSession, label: str) -> str:
    """Create an empty database in the shared folder and return its name."""
    name = unique_name(label)
    spark.sql(
        f"CREATE DATABASE {name} LOCATION {quote_text(f'{get_shared_folder(spark)}/{name}')}"
    )
    _register_cleanup(lambda: spark.sql(f"DROP DATABASE {name} CASCADE"))
    return name


def allocate_scratch_table_name(spark: SparkSession, label: str) -> str:
    """Return a table name in a new scratch database, for jobs with no table specified."""
    return f"{create_scratch_database(spark, label)}.{label}"


def checkpoint_reliably(rows: DataFrame) -> DataFrame:
    """Eagerly checkpoint the DataFrame to reliable storage, truncating its lineage."""
    get_shared_folder(rows.sparkSession)
    return rows.checkpoint()


def checkpointed_with(rows: DataFrame, /, **metrics: Column) -> tuple[DataFrame, dict]:
    """Run :func:`checkpoint_reliably` and collect aggregate metrics in the same job."""
    observation = Observation()
    metric_columns = (metric.alias(name) for name, metric in metrics.items())
    return (
        checkpoint_reliably(rows.observe(observation, *metric_columns)),
        observation.get,
    )


def materialize_to_parquet(rows: DataFrame) -> DataFrame:
    """Like :func:`checkpoint_reliably`, but use Parquet so Spark gets accurate size statistics."""
    spark = rows.sparkSession
    folder = create_staging_folder(spark)
    rows.write.mode("append").parquet(folder)
    return spark.read.schema(rows.schema).parquet(folder)
