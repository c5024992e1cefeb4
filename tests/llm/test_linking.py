"""Tests for connected components against a disjoint-set reference implementation."""

import random
from itertools import pairwise
from pathlib import Path

from tableferry.llm import linking
from tableferry.llm.frames import workspace
from tableferry.session import changed_settings
from tests.llm.support import reference_component_labels
from tests.support import create_df


def test_finds_chain_and_star_components_spanning_multiple_tasks(spark, monkeypatch):
    rng = random.Random(0)
    edges = [
        *pairwise(range(150)),
        *((-(2**63), leaf) for leaf in range(1000, 1300)),
        *((rng.randrange(2000, 2300), rng.randrange(2000, 2300)) for _ in range(150)),
        (2**63 - 1, 7),
        (7, 8),
    ]
    edges = [(src, dst) for src, dst in edges if src != dst]
    monkeypatch.setattr(linking, "LINKS_AT_ONCE", 100)
    small_batch_conf = {"spark.sql.execution.arrow.maxRecordsPerBatch": "100"}
    with changed_settings(spark, small_batch_conf), workspace(spark) as materialize:
        edges_df = create_df(
            spark, "node long, other long", *edges, (5000, 5000), (None, 1)
        )
        actual = dict(
            linking.find_connected_components(edges_df, materialize).collect()
        )
    assert actual == reference_component_labels(
        {node for edge in edges for node in edge}, edges
    )


def test_workspace_uses_checkpoint_dir_and_cleans_up_on_exit(spark):
    with workspace(spark) as materialize:
        data_file = Path(
            materialize(spark.range(3)).inputFiles()[0].removeprefix("file://")
        )
        assert (
            data_file.is_relative_to(spark.conf.get("spark.checkpoint.dir"))
            and data_file.exists()
        )
    assert not data_file.exists()
