"""Tests comparing the graph algorithms with breadth-first search on a union of small graphs."""

import random
from collections import defaultdict
from functools import cache
from itertools import pairwise

import pytest

from tableferry.operators import graph
from tableferry.session import changed_settings
from tableferry.sources.scratch import checkpointed_with, materialize_to_parquet
from tests.support import get_executed_plan, create_df


def make_edges() -> set[tuple[str, str]]:
    rng, edges = random.Random(7), set()
    for graph_id in range(60):
        names = [
            f"g{graph_id}.{node}" for node in rng.sample(range(99), rng.randint(2, 14))
        ]
        for _ in range(rng.randint(1, 20)):
            endpoints = rng.sample(names, 2)
            is_acyclic = graph_id < 25
            edges.add(
                tuple(sorted(endpoints, key=names.index) if is_acyclic else endpoints)
            )
    edges.update(pairwise(f"chain.{node}" for node in range(21)))
    edges.update(pairwise(f"ring.{node}" for node in [*range(19), 0]))
    # Two cycles connected by a bridge node that belongs to neither.
    edges.update(pairwise(f"bridge.{node}" for node in "xyxabcb"))
    return edges


EDGES = make_edges()
NODES = {node for edge in EDGES for node in edge} | {"alone.a"}


def build_adjacency_list(edges) -> dict[str, set[str]]:
    adjacency = defaultdict(set)
    for src, dst in edges:
        adjacency[src].add(dst)
    return adjacency


SUCCESSORS = build_adjacency_list(EDGES)


def search(start: str, adjacency: dict[str, set[str]] = SUCCESSORS) -> dict[str, int]:
    """Return the shortest distance to each reachable node, including ``start`` if it is in a cycle."""
    distances, frontier, distance = {}, {start}, 0
    while frontier:
        distance += 1
        frontier = {
            neighbor for node in frontier for neighbor in adjacency[node]
        } - distances.keys()
        distances.update(dict.fromkeys(frontier, distance))
    return distances


REACHABLE_NODES = {node: search(node) for node in NODES}
CYCLE_IDS = {
    node: min(
        other for other in REACHABLE_NODES[node] if node in REACHABLE_NODES[other]
    )
    for node in NODES
    if node in REACHABLE_NODES[node]
}


@cache
def level_of(node: str) -> int | None:
    if REACHABLE_NODES[node].keys() & CYCLE_IDS.keys():
        return None
    return max((level_of(successor) + 1 for successor in SUCCESSORS[node]), default=0)


@pytest.fixture
def edges(spark):
    return create_df(spark, "node string, next string", *EDGES)


@pytest.fixture
def nodes(spark):
    return create_df(spark, "node string", *((node,) for node in NODES))


def test_levels_match_longest_path_lengths(nodes, edges):
    assert dict(graph.compute_levels(nodes, edges).collect()) == {
        node: level_of(node) for node in NODES
    }


def test_levels_are_unchanged_when_hop_budget_limits_path_doubling(
    nodes, edges, monkeypatch
):
    monkeypatch.setattr(graph, "HOP_BUDGET_FLOOR", 0)
    monkeypatch.setattr(graph, "HOP_BUDGET_PER_EDGE", 2)
    assert dict(graph.compute_levels(nodes, edges).collect()) == {
        node: level_of(node) for node in NODES
    }


def test_levels_converge_on_long_chain(spark):
    nodes = spark.range(3_000).selectExpr("string(id) AS node")
    edges = spark.range(1, 3_000).selectExpr(
        "string(id) AS node", "string(id - 1) AS next"
    )
    assert (
        graph.compute_levels(nodes, edges).filter("NOT level <=> int(node)").isEmpty()
    )


def test_shortest_distances_with_auto_broadcast_disabled(spark, edges):
    with changed_settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        actual = graph.compute_shortest_distances(edges, edges).collect()
    assert sorted(actual) == sorted(
        (n, *pair) for n in NODES for pair in REACHABLE_NODES[n].items()
    )


def test_shortest_distances_to_subset_of_targets(edges):
    actual = graph.compute_shortest_distances(
        edges, edges.filter("next LIKE '%0'")
    ).collect()
    expected = [
        (n, *pair)
        for n in NODES
        for pair in REACHABLE_NODES[n].items()
        if pair[0].endswith("0")
    ]
    assert sorted(actual) == sorted(expected)


def test_detects_cycles_and_nodes_that_reach_them(nodes, edges):
    expected = []
    for node in NODES:
        if reachable_cycle_ids := [
            CYCLE_IDS[other] for other in REACHABLE_NODES[node] if other in CYCLE_IDS
        ]:
            expected.append(
                (node, node in CYCLE_IDS, CYCLE_IDS.get(node, min(reachable_cycle_ids)))
            )
    assert ("bridge.a", False, "bridge.b") in expected
    assert sorted(graph.cycles(nodes, edges).collect()) == sorted(expected)


def test_reachable_counts_are_exact_at_low_cardinality(edges):
    expected = {node: len(REACHABLE_NODES[node].keys() - {node}) for node, _ in EDGES}
    assert dict(graph.estimate_reachable_counts(edges).collect()) == expected


def test_connected_components_ignore_direction_and_unknown_nodes(nodes, edges):
    valid_edges = [edge for edge in EDGES if "chain.9" not in edge]
    adjacency = build_adjacency_list(
        [*valid_edges, *(edge[::-1] for edge in valid_edges)]
    )
    components = defaultdict(set)
    for node, label in graph.find_connected_components(
        nodes.filter("node <> 'chain.9'"), edges
    ).collect():
        components[label or node].add(node)
    expected = {
        frozenset({node, *search(node, adjacency)}) for node in NODES - {"chain.9"}
    }
    assert set(map(frozenset, components.values())) == expected


def test_long_compressible_node_names_are_not_broadcast(spark, monkeypatch):
    def build_name_expr(id_expr: str) -> str:
        return f"repeat('x', 1000) || ({id_expr})"

    nodes = materialize_to_parquet(
        spark.range(2_000).selectExpr(f"{build_name_expr('id')} AS node")
    )
    edges = (
        spark.range(0, 2_000, 2)
        .selectExpr(build_name_expr("id"), build_name_expr("id + 1"))
        .toDF("node", "next")
    )
    plans = []

    def record_plan_and_checkpoint(df, **metrics):
        plans.append(get_executed_plan(df))
        return checkpointed_with(df, **metrics)

    monkeypatch.setattr(graph, "checkpointed_with", record_plan_and_checkpoint)
    with changed_settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "1m"}):
        component_sizes = (
            graph.find_connected_components(nodes, edges)
            .groupBy("label")
            .count()
            .collect()
        )
    assert [size for _, size in component_sizes] == [2] * 1_000
    broadcasts = [
        line for line in "\n".join(plans).splitlines() if "BroadcastExchange" in line
    ]
    assert not any("string" in line for line in broadcasts)


def test_handles_graph_without_edges(nodes, edges):
    empty_edges = edges.limit(0)
    assert {
        row.level for row in graph.compute_levels(nodes, empty_edges).collect()
    } == {0}
    assert graph.cycles(nodes, empty_edges).isEmpty()
    assert graph.compute_shortest_distances(empty_edges, empty_edges).isEmpty()
    assert {
        row.label
        for row in graph.find_connected_components(nodes, empty_edges).collect()
    } == {None}
