"""Host trust and distrust scores, computed as two personalized PageRanks that share their joins.

Trust propagates along links from trusted hosts (Gyongyi et al., "Combating web spam with
TrustRank", 2004). Distrust propagates backwards from blocked hosts to the hosts that link to them.
"""

from math import inf

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lit

from tableferry.llm.frames import Materializer
from tableferry.operators.skew import skew_aware_join
from tableferry.sources.scratch import checkpointed_with

RANK_TYPES = ("trust", "distrust")

_IS_REACHED = "trust + distrust > 0"


def _build_transitions(links: DataFrame) -> DataFrame:
    """Return the transition probability from ``host`` to ``next`` for each link and direction."""
    edges = links.selectExpr(
        "stack(2, host, target, true, target, host, false) AS (host, next, is_along)"
    )
    degrees = edges.groupBy("host", "is_along").count()
    return skew_aware_join(edges, degrees, ["host", "is_along"], "inner").selectExpr(
        "host",
        "next",
        "if(is_along, 1 / count, 0) AS trust_share",
        "if(is_along, 0, 1 / count) AS distrust_share",
    )


def _propagate_ranks(
    ranks: DataFrame, transitions: DataFrame, damping: float
) -> tuple[DataFrame, float]:
    """Run one iteration as a single job. Return the new ranks and the L1 change in rank flows."""
    contributions = ranks.join(transitions, "host").select(
        col("next").alias("host"),
        *(
            (damping * col(kind) * col(f"{kind}_share")).alias(f"{kind}_flow")
            for kind in RANK_TYPES
        ),
    )
    previous_flows = ranks.drop(*RANK_TYPES).withColumnsRenamed(
        {f"{kind}_flow": kind for kind in RANK_TYPES}
    )
    combined_df = previous_flows.unionByName(contributions, allowMissingColumns=True)
    sums = (
        coalesce(F.sum(name), lit(0.0)).alias(name) for name in combined_df.columns[1:]
    )
    state, totals = checkpointed_with(
        combined_df.groupBy("host").agg(*sums),
        change=F.sum(
            sum(F.abs(col(f"{kind}_flow") - col(kind)) for kind in RANK_TYPES)
        ),
        **{kind: F.sum(f"{kind}_flow") for kind in RANK_TYPES},
    )
    new_ranks = {
        kind: col(f"{kind}_flow") + (1 - (totals[kind] or 0.0)) * col(f"{kind}_seed")
        for kind in RANK_TYPES
    }
    return state.withColumns(new_ranks).filter(_IS_REACHED), totals["change"] or 0.0


def compute_host_ranks(
    links: DataFrame,
    seeds: DataFrame,
    store: Materializer,
    damping: float,
    tolerance: float,
) -> DataFrame:
    """Compute ``trust`` and ``distrust`` for each ``host`` that is a seed or reachable from one.

    ``links`` holds distinct (``host``, ``target``) pairs. ``seeds`` holds per-host ``trust`` and
    ``distrust`` weights. Each rank sums to 1, or to 0 if it has no seed. Rank lost to damping or
    dangling hosts is redistributed to the seeds. Iteration stops once the L1 change in rank flows
    is at most ``tolerance``. Join partitions skewed by high-degree hosts are split adaptively, and
    contributions to those hosts are partially aggregated before the shuffle.
    """
    transitions = store(_build_transitions(links))
    totals = seeds.agg(*(F.sum(kind).alias(kind) for kind in RANK_TYPES)).first()
    ranks = (
        seeds.select(
            "host",
            *((col(kind) / (totals[kind] or 1)).alias(kind) for kind in RANK_TYPES),
        )
        .withColumns({f"{kind}_seed": col(kind) for kind in RANK_TYPES})
        .withColumns({f"{kind}_flow": lit(0.0) for kind in RANK_TYPES})
        .filter(_IS_REACHED)
    )
    # Each iteration shrinks the delta by at least the damping factor, so the loop converges.
    delta = inf
    while delta > tolerance:
        ranks, delta = _propagate_ranks(ranks, transitions, damping)
    return ranks.select("host", *RANK_TYPES)
