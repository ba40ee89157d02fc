"""Connected components by iterative graph contraction, similar to Boruvka's algorithm.

In each pass every node points to its neighbour with the lowest hash, and nodes whose pointers lead
to the same leader are merged. Each pass shrinks the graph severalfold, so even a long chain takes
a logarithmic number of passes, and the first pass dominates the total cost.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import count, lit, min_by, xxhash64

from claimstar.operators.joins import skew_safe_join
from claimstar.runtime.scratch import materialize, materialize_with_metric

_EXTRA_POINTER_JUMPS = 2


def connected_components(nodes: DataFrame, edges: DataFrame) -> DataFrame:
    """Return the ``component`` (smallest node id) and its ``size`` for each distinct ``node``.

    ``edges`` holds the undirected pairs ``a, b``. An isolated node is its own component.
    """
    merges = []
    remaining_edges, num_edges = _deduplicate_edges(edges)
    while num_edges:
        leaders = materialize(
            _choose_leaders(remaining_edges, seed=len(merges)), "leaders"
        )
        merges.append(leaders)
        remaining_edges, num_edges = _deduplicate_edges(
            contract_edges(remaining_edges, leaders)
        )
    if not merges:
        return nodes.selectExpr("node", "node AS component", "1L AS size")

    roots = resolve_final_leaders(merges)
    components = roots.groupBy("leader").agg(
        F.min("node").alias("component"), count("*").alias("size")
    )
    assignments = skew_safe_join(roots, components, ["leader"], spread_by="node")
    return nodes.join(assignments, "node", "left").selectExpr(
        "node", "coalesce(component, node) AS component", "coalesce(size, 1) AS size"
    )


def _deduplicate_edges(edges: DataFrame) -> tuple[DataFrame, int]:
    canonical_edges = edges.filter("a != b").selectExpr(
        "least(a, b) AS a", "greatest(a, b) AS b"
    )
    return materialize_with_metric(canonical_edges.distinct(), count("*"), "links")


def _choose_leaders(edges: DataFrame, seed: int) -> DataFrame:
    """Choose each node's leader by following pointers for a fixed number of hops.

    Every walk eventually reaches a two-node cycle, whose smaller node becomes the leader. A walk
    that stops before the cycle still ends in the same component, so the result remains correct.
    """
    pointers = materialize(
        edges.selectExpr("stack(2, a, b, b, a) AS (here, other)")
        .groupBy("here")
        .agg(min_by("other", xxhash64(lit(seed), "other")).alias("next")),
        "pointers",
    )
    walks = pointers.selectExpr("here AS node", "here", "next")
    for _ in range(_EXTRA_POINTER_JUMPS):
        next_hops = walks.selectExpr("node", "next AS here")
        walks = skew_safe_join(next_hops, pointers, ["here"], "inner", spread_by="node")
    return walks.selectExpr("node", "least(here, next) AS leader")


def contract_edges(edges: DataFrame, leaders: DataFrame) -> DataFrame:
    """Replace the endpoints ``a`` and ``b`` of each edge using the ``node, leader`` mapping."""
    joined = edges
    for endpoint, other_endpoint in (("a", "b"), ("b", "a")):
        lookup_df = leaders.toDF(endpoint, f"{endpoint}_leader")
        joined = skew_safe_join(
            joined, lookup_df, [endpoint], "inner", other_endpoint, census=edges
        )
    return joined.drop("a", "b").withColumnsRenamed({"a_leader": "a", "b_leader": "b"})


def resolve_final_leaders(merges: Sequence[DataFrame]) -> DataFrame:
    """Resolve each original node's final leader from successive ``node, leader`` mappings.

    The mappings are composed in reverse order, smallest first, so the largest is joined only once.
    """
    roots = merges[-1]
    for leaders in reversed(merges[:-1]):
        joined = skew_safe_join(
            leaders, roots.toDF("leader", "root"), ["leader"], "left", "node"
        )
        roots = materialize(
            joined.selectExpr("node", "nvl(root, leader) AS leader"), "roots"
        )
    return roots
