"""Graph algorithms implemented as iterative joins. Each edge is a (``node``, ``next``) row.

Values propagate in reverse, from ``next`` to ``node``. Each iteration also self-joins the hops to
double their stride (path doubling), so a path of length *n* takes about log2(*n*) iterations. Nodes
with no remaining hops leave the active set, so later iterations process only the deep parts of the
graph. Doubling stops when a high-degree node would push the hop count over budget; iteration then
continues at the current stride. There is no depth limit, and every iteration ends in a reliable
checkpoint.
"""

from dataclasses import dataclass
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    count_if,
    expr,
    least,
    lit,
    posexplode,
    struct,
    theta_sketch_agg,
    theta_sketch_estimate,
    when,
    xxhash64,
)

from tableferry.operators.skew import can_broadcast, skew_aware_join
from tableferry.sources.scratch import (
    checkpoint_reliably,
    checkpointed_with,
    materialize_to_parquet,
)

# Path doubling may produce this many hops per original edge, or the floor, whichever is larger.
HOP_BUDGET_PER_EDGE = 8
HOP_BUDGET_FLOOR = 8_000_000

_IS_HOP = "next IS NOT NULL"
_IS_VALUE = "next IS NULL"
_ROW_OVERHEAD_BYTES = 32
_SKETCH_BITS = 12
# Spark's size estimate for a checkpoint squares with every self-join; writing to Parquet resets it.
_ITERATIONS_PER_MATERIALIZATION = 8


@dataclass(frozen=True)
class _PropagationRule:
    """SQL expressions over the ``value`` column that define how values propagate.

    Attributes:
        extended: The value after propagating across ``stride`` edges.
        merged: The aggregate that combines the values received by a node.
        is_open: A predicate that holds for at least one row while longer walks could change a value.
            It may reference the ``previous`` value; ``{length}`` is the walk length covered so far.
        per: Additional grouping columns. A node has one value per combination of them.
    """

    extended: str
    merged: str
    is_open: str
    per: tuple[str, ...] = ()


@dataclass(frozen=True)
class _PropagationResult:
    """The ``values`` over all walks of up to ``length`` edges, and the remaining ``hops``, if any."""

    values: DataFrame
    length: int
    hops: DataFrame | None


def _doubling_fits_budget(hops: DataFrame, hop_count: int, budget: int) -> bool:
    if hop_count * hop_count // 4 <= budget:
        return True
    endpoints = hops.select(
        posexplode(array("node", "next")).alias("is_arrival", "end")
    )
    pair_count = F.sum("is_arrival").cast("double") * F.sum(1 - col("is_arrival"))
    return (
        endpoints.groupBy("end")
        .agg(pair_count.alias("pairs"))
        .agg(F.sum("pairs"))
        .first()[0]
        <= budget
    )


def _get_endpoint_values(
    values: DataFrame, hops: DataFrame, hop_bytes: int
) -> DataFrame:
    """Return the values of nodes that are an endpoint of at least one hop."""
    endpoints = hops.selectExpr("explode(array(node, next)) AS node")
    if can_broadcast(hops.sparkSession, hop_bytes):
        return skew_aware_join(values, endpoints, "node", "left_semi", hop_bytes)
    return skew_aware_join(values, endpoints.distinct(), "node", "left_semi")


def _run_iteration(
    state: DataFrame, rule: _PropagationRule, hop_bytes: int, use_doubling: bool
) -> DataFrame:
    """Run one iteration. Hops and values share a DataFrame so that a single join advances both."""
    hops = state.filter(_IS_HOP)
    values = state.filter(_IS_VALUE)
    retained = _get_endpoint_values(values, hops, hop_bytes)
    retained, to_propagate = (
        (retained, state) if use_doubling else (retained.unionByName(hops), values)
    )
    reversed_hops = hops.selectExpr("next AS node", "node AS origin", "steps AS stride")
    propagated = skew_aware_join(
        to_propagate, reversed_hops, "node", "inner", hop_bytes
    ).selectExpr(
        "origin AS node",
        "next",
        "stride + steps AS steps",
        *rule.per,
        f"{rule.extended} AS value",
    )
    return (
        retained.selectExpr("*", "value AS previous")
        .unionByName(propagated, allowMissingColumns=True)
        .groupBy("node", "next", "steps", *rule.per)
        .agg(expr(f"{rule.merged} AS value"), expr("max(previous) AS previous"))
    )


def _materialize_with_metrics(state: DataFrame, is_open: str) -> tuple[DataFrame, dict]:
    hop_bytes = f"octet_length(string(node)) + octet_length(string(next)) + {_ROW_OVERHEAD_BYTES}"
    state, metrics = checkpointed_with(
        state,
        hops=count("next"),
        bytes=expr(f"sum({hop_bytes})"),
        open=expr(f"count_if({is_open})"),
    )
    return state.drop("previous"), metrics


def _propagate(
    edges: DataFrame, values: DataFrame, rule: _PropagationRule
) -> _PropagationResult:
    """Aggregate each node's ``value`` with the values of all nodes reachable from it."""
    initial_hops = edges.selectExpr("node", "next", "1 AS steps")
    state, metrics = _materialize_with_metrics(
        values.unionByName(initial_hops, allowMissingColumns=True), _IS_VALUE
    )
    budget = max(HOP_BUDGET_FLOOR, HOP_BUDGET_PER_EDGE * metrics["hops"])
    states = [state]
    length = 0
    stride = 1
    use_doubling = True

    while metrics["hops"] and metrics["open"]:
        use_doubling = use_doubling and _doubling_fits_budget(
            state.filter(_IS_HOP), metrics["hops"], budget
        )
        length += stride
        stride *= 2 if use_doubling else 1
        next_state = _run_iteration(state, rule, metrics["bytes"], use_doubling)
        state, metrics = _materialize_with_metrics(
            next_state, rule.is_open.format(length=length)
        )
        if len(states) % _ITERATIONS_PER_MATERIALIZATION == 0:
            state = materialize_to_parquet(state)
        states.append(state)

    # Nodes that left the active set have their final values in earlier states.
    value_history = reduce(DataFrame.unionByName, states).filter(_IS_VALUE)
    final_values = value_history.groupBy("node", *rule.per).agg(
        expr(f"{rule.merged} AS value")
    )
    remaining_hops = (
        state.filter(_IS_HOP).select("node", "next") if metrics["hops"] else None
    )
    return _PropagationResult(final_values, length, remaining_hops)


def filter_edges_by_nodes(edges: DataFrame, nodes: DataFrame) -> DataFrame:
    """Return the edges with both endpoints in ``nodes``."""
    outgoing_edges = skew_aware_join(edges, nodes.select("node"), "node", "left_semi")
    return skew_aware_join(
        outgoing_edges, nodes.selectExpr("node AS next"), "next", "left_semi"
    )


def reverse_edges(edges: DataFrame) -> DataFrame:
    return edges.selectExpr("next AS node", "node AS next")


def _filter_edges_with_successors(edges: DataFrame) -> DataFrame:
    """Return the edges whose destination has an outgoing edge."""
    return skew_aware_join(
        edges, edges.selectExpr("node AS next").distinct(), "next", "left_semi"
    )


def _compute_longest_walks(nodes: DataFrame, edges: DataFrame) -> _PropagationResult:
    # Levels are contiguous, so if no node has level length - 1, no higher finite level exists.
    rule = _PropagationRule(
        "value + stride", "max(value)", is_open="value = {length} - 1"
    )
    return _propagate(edges, nodes.selectExpr("node", "0 AS value"), rule)


def compute_levels(nodes: DataFrame, edges: DataFrame) -> DataFrame:
    """Return each ``node`` with its ``level``, the length of the longest path starting from it.

    The level is null if the node is on a cycle or can reach one. Both endpoints of every edge must
    be in ``nodes``; see :func:`filter_edges_by_nodes`.
    """
    walks = _compute_longest_walks(nodes, edges)
    level = col("value")
    if walks.hops is not None:
        level = when(level < walks.length, level)
    return walks.values.select("node", level.alias("level"))


def compute_shortest_distances(
    edges: DataFrame, terminal_edges: DataFrame
) -> DataFrame:
    """Return the shortest ``distance`` from ``node`` to ``goal`` over paths ending in a terminal edge.

    ``terminal_edges`` must be a subset of ``edges``. Only distances to their destinations are
    tracked, so the cost scales with the output size rather than the full transitive closure.
    """
    rule = _PropagationRule(
        "value + stride", "min(value)", is_open="value = {length} + 1", per=("goal",)
    )
    initial_distances = terminal_edges.selectExpr("node", "next AS goal", "1 AS value")
    return _propagate(
        _filter_edges_with_successors(edges), initial_distances, rule
    ).values.toDF("node", "goal", "distance")


def propagate_min_labels(edges: DataFrame, labels: DataFrame) -> DataFrame:
    """Return the minimum ``label`` over each ``node`` and all nodes reachable from it."""
    extended_value = "struct(value.label, value.distance + stride AS distance)"
    rule = _PropagationRule(
        f"if(value IS NULL, NULL, {extended_value})",
        "min(value)",
        is_open="value.distance = {length}",
    )
    initial_values = labels.selectExpr("node", "struct(label, 0 AS distance) AS value")
    return _propagate(edges, initial_values, rule).values.select("node", "value.label")


def estimate_reachable_counts(edges: DataFrame) -> DataFrame:
    """Estimate ``reached``, the number of other reachable nodes, per ``node`` with an outgoing edge.

    Each node stores one Theta sketch (at most 32 KB, exact up to 4,096 nodes) instead of one row
    per reachable node.
    """
    estimate_changed = "theta_sketch_estimate(value) <> theta_sketch_estimate(previous)"
    rule = _PropagationRule(
        "value", f"theta_union_agg(value, {_SKETCH_BITS})", is_open=estimate_changed
    )
    # Include each node in its own sketch so that being on a cycle does not affect the count.
    sketches = (
        edges.selectExpr("node", "explode(array(node, next)) AS member")
        .groupBy("node")
        .agg(theta_sketch_agg(xxhash64("member"), _SKETCH_BITS).alias("value"))
    )
    reachable_count = F.round(theta_sketch_estimate("value")).cast("bigint") - 1
    merged_sketches = _propagate(
        _filter_edges_with_successors(edges), sketches, rule
    ).values
    return merged_sketches.select("node", reachable_count.alias("reached"))


def _find_strongly_connected_components(edges: DataFrame) -> DataFrame:
    """Label each ``node`` on a cycle with the minimum node of its strongly connected component.

    Nodes in a component share the same minimum descendant and the same minimum ancestor. When those
    two are equal, the component is resolved. Edges between nodes with different label pairs are
    dropped, and the remaining unresolved edges go into the next iteration.
    """

    def tag_direction(directed_edges: DataFrame, is_forward: bool) -> DataFrame:
        endpoint_exprs = (
            f"struct({endpoint} AS name, {is_forward} AS ahead) AS {endpoint}"
            for endpoint in ("node", "next")
        )
        return directed_edges.selectExpr(*endpoint_exprs)

    min_label_pair = expr(
        "array(min(label) FILTER (WHERE node.ahead), min(label) FILTER (WHERE NOT node.ahead))"
    )
    is_resolved = expr("pair[0] = pair[1]")
    components = []
    while True:
        bidirectional_edges = tag_direction(edges, True).union(
            tag_direction(reverse_edges(edges), False)
        )
        endpoints = bidirectional_edges.selectExpr(
            "explode(array(node, next)) AS node"
        ).distinct()
        min_labels = propagate_min_labels(
            bidirectional_edges, endpoints.withColumn("label", col("node.name"))
        )
        label_pairs = min_labels.groupBy(col("node.name").alias("node")).agg(
            min_label_pair.alias("pair")
        )
        internal_edges = skew_aware_join(edges, label_pairs, "node", "inner")
        internal_edges = skew_aware_join(
            internal_edges,
            label_pairs.toDF("next", "pair"),
            ["next", "pair"],
            "left_semi",
        )
        internal_edges, metrics = checkpointed_with(
            internal_edges, undecided=count_if(~is_resolved)
        )
        components.append(
            internal_edges.filter(is_resolved).selectExpr("node", "pair[0] AS label")
        )
        if not metrics["undecided"]:
            return reduce(DataFrame.union, components).distinct()
        edges = materialize_to_parquet(
            internal_edges.filter(~is_resolved).select("node", "next")
        )


def cycles(nodes: DataFrame, edges: DataFrame) -> DataFrame:
    """Return each ``node`` that is on or can reach a cycle, with ``on_cycle`` and ``cycle_id``.

    A cycle's ID is the minimum node of its strongly connected component. A node that only reaches
    cycles gets the minimum of their IDs. Both endpoints of every edge must be in ``nodes``; see
    :func:`filter_edges_by_nodes`.
    """
    walks = _compute_longest_walks(nodes, edges)
    if walks.hops is None:
        return nodes.filter(lit(False)).selectExpr(
            "node", "false AS on_cycle", "node AS cycle_id"
        )
    # Prune the search: every node on a cycle both starts and ends a long walk, but few others do.
    cycle_reaching_edges = materialize_to_parquet(
        filter_edges_by_nodes(edges, walks.hops.select("node").distinct())
    )
    destinations = walks.hops.selectExpr("next AS node").distinct()
    cycle_members = materialize_to_parquet(
        _find_strongly_connected_components(
            materialize_to_parquet(
                filter_edges_by_nodes(cycle_reaching_edges, destinations)
            )
        )
    )
    return (
        propagate_min_labels(cycle_reaching_edges, cycle_members)
        .join(cycle_members.toDF("node", "own"), "node", "left")
        .selectExpr(
            "node", "own IS NOT NULL AS on_cycle", "coalesce(own, label) AS cycle_id"
        )
    )


def _contract_graph(links: DataFrame, node_bytes: int) -> tuple[DataFrame, DataFrame]:
    """Merge nodes by the minimum hash within two edges; return the labels and contracted edges."""
    bidirectional_edges = links.union(reverse_edges(links))
    # xxhash64 is one-to-one on a single 64-bit integer, so node hashes cannot collide.
    min_hash = F.min(least(xxhash64("node"), xxhash64("next")))
    one_hop_labels = bidirectional_edges.groupBy("next").agg(min_hash.alias("label"))
    two_hop_labels = skew_aware_join(
        bidirectional_edges, one_hop_labels, "next", "inner", node_bytes
    )
    labels = checkpoint_reliably(
        two_hop_labels.groupBy("node").agg(F.min("label").alias("label"))
    )
    for endpoint in ("node", "next"):
        links = skew_aware_join(
            links,
            labels.toDF(endpoint, f"new_{endpoint}"),
            endpoint,
            "inner",
            node_bytes,
        )
    endpoint_exprs = (
        "least(new_node, new_next) AS node",
        "greatest(new_node, new_next) AS next",
    )
    return (
        labels,
        links.filter("new_node <> new_next").selectExpr(*endpoint_exprs).distinct(),
    )


def find_connected_components(nodes: DataFrame, edges: DataFrame) -> DataFrame:
    """Return each distinct ``node`` with its connected component ``label``, or null if isolated.

    Edges are treated as undirected, and those with an endpoint outside ``nodes`` are ignored. Each
    iteration shrinks any graph by a constant factor in expectation (Łącki, Mirrokni and Włodarczyk,
    "Connected Components at Scale via Local Contractions", 2018).
    """
    # Names compress so well that Spark would underestimate their size and broadcast millions of them.
    node_ids, name_metrics = checkpointed_with(
        nodes.selectExpr("node AS name", "monotonically_increasing_id() AS id"),
        bytes=expr(f"sum(octet_length(string(name)) + {_ROW_OVERHEAD_BYTES})"),
    )
    links = edges.select("node", "next")
    for endpoint in ("node", "next"):
        links = skew_aware_join(
            links,
            node_ids.toDF(endpoint, "id"),
            endpoint,
            "inner",
            name_metrics["bytes"],
        )
        links = links.drop(endpoint).withColumnRenamed("id", endpoint)
    links, metrics = checkpointed_with(links, links=count("*"))

    iterations = []
    while metrics["links"] or not iterations:
        node_bytes = 2 * metrics["links"] * _ROW_OVERHEAD_BYTES
        labels, links = _contract_graph(links, node_bytes)
        iterations.append((labels, node_bytes))
        links, metrics = checkpointed_with(links, links=count("*"))
        if len(iterations) % (_ITERATIONS_PER_MATERIALIZATION // 2) == 0:
            links = materialize_to_parquet(links)

    # Labels can collide across iterations, so pair each label with its iteration number.
    final_labels, final_bytes = None, None
    for iteration, (labels, node_bytes) in reversed(list(enumerate(iterations))):
        component_label = struct(lit(iteration).alias("pass"), "label")
        if final_labels is not None:
            labels = skew_aware_join(
                labels,
                final_labels.toDF("label", "later"),
                "label",
                "left",
                final_bytes,
            )
            component_label = coalesce("later", component_label)
        final_labels = labels.select("node", component_label)
        final_bytes = node_bytes
    labeled_nodes = skew_aware_join(
        node_ids, final_labels.toDF("id", "label"), "id", "left", final_bytes
    )
    return labeled_nodes.selectExpr("name AS node", "label")
