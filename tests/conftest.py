"""Shared fixtures, including a small Spark session and the sample dataset path."""

import os
from collections.abc import Iterator

import pytest
from pyspark.sql import SparkSession

from tableferry.session import build_session
from tableferry.sources.catalogs import Catalogs
from tableferry.sources.scratch import allocate_scratch_table_name

pytest.register_assert_rewrite("tests.support")


@pytest.fixture(scope="session")
def spark(tmp_path_factory: pytest.TempPathFactory) -> Iterator[SparkSession]:
    base_dir = tmp_path_factory.mktemp("spark")
    # Whole-stage codegen costs more time than it saves on such small datasets.
    spark_conf = {
        "spark.checkpoint.dir": str(base_dir / "shared"),
        "spark.sql.warehouse.dir": str(base_dir / "warehouse"),
        "spark.sql.shuffle.partitions": "4",
        "spark.sql.codegen.wholeStage": "false",
        "spark.ui.showConsoleProgress": "false",
    }
    session = build_session("local[4]", spark_conf)
    session.sparkContext.setLogLevel("OFF")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def data_dir() -> str:
    """Return the sample dataset path. Set ``TEST_DATASET`` to use another, such as a larger one."""
    return os.path.join(
        os.environ["TEST_DATA_DIR"], os.environ.get("TEST_DATASET", "sf0.01")
    )


@pytest.fixture
def catalogs(spark: SparkSession) -> Catalogs:
    return Catalogs.sandbox(spark)


@pytest.fixture
def table(spark: SparkSession) -> str:
    """Return the name of a table that does not exist yet."""
    return allocate_scratch_table_name(spark, "subject")
