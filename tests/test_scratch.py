"""Tests that intermediate results use the shared scratch directory, not a worker's local disk."""

from pathlib import Path
from unittest.mock import Mock

import pytest

from tableferry.errors import MigrationError
from tableferry.sources.scratch import (
    SHARED_FOLDER_SETTING,
    disposable_scratch,
    allocate_scratch_table_name,
    get_shared_folder,
    materialize_to_parquet,
)


def mock_session_without_scratch_dir(master: str) -> Mock:
    session = Mock()
    session.conf.get.return_value = (
        session.sparkContext.getCheckpointDir.return_value
    ) = None
    session.sparkContext.master = master
    return session


def test_results_are_written_to_configured_scratch_dir(spark):
    scratch_dir = spark.conf.get(SHARED_FOLDER_SETTING)
    assert all(
        scratch_dir in file
        for file in materialize_to_parquet(spark.range(3)).inputFiles()
    )
    assert scratch_dir in spark.sparkContext.getCheckpointDir()


def test_disposable_scratch_removes_only_data_created_in_its_scope(spark):
    scratch_dir = Path(spark.conf.get(SHARED_FOLDER_SETTING))
    existing_df = materialize_to_parquet(spark.range(3))
    existing_paths = set(scratch_dir.iterdir())
    with disposable_scratch():
        materialize_to_parquet(existing_df).write.saveAsTable(
            allocate_scratch_table_name(spark, "passing")
        )
        assert len(set(scratch_dir.iterdir()) - existing_paths) == 2
    assert set(scratch_dir.iterdir()) == existing_paths and existing_df.count() == 3


@pytest.mark.parametrize(
    "master", ["yarn", "spark://host:7077", "local-cluster[2,1,1024]"]
)
def test_cluster_requires_configured_scratch_dir(master):
    with pytest.raises(MigrationError, match=SHARED_FOLDER_SETTING):
        get_shared_folder(mock_session_without_scratch_dir(master))


def test_local_session_falls_back_to_temp_dir():
    session = mock_session_without_scratch_dir("local[2]")
    scratch_dir = get_shared_folder(session)
    session.sparkContext.setCheckpointDir.assert_called_once_with(scratch_dir)
