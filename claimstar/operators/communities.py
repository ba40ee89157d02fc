"""Community detection on a weighted graph by greedy modularity optimisation (after Newman, 2004).

In each pass every community selects the neighbour with the best modularity gain. Communities that
select the same neighbour, or each other, are merged, so the next pass runs on a smaller graph.
Modularity discounts edges expected from degree alone, so a hub does not absorb the whole graph.
Greedy merging never revisits an earlier choice, so a final local-move step lets each node switch
to its best community.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    explode,
    expr,
    greatest,
    least,
    struct,
    when,
)

from claimstar.operators.components import contract_edges, resolve_final_leaders
from claimstar.operators.joins import skew_safe_join
from claimstar.runtime.scratch import materialize, materialize_with_metric


def detect_communities(edges: DataFrame, min_gain: float = 0.005) -> DataFrame:
    """Assign a ``community`` to each ``node`` in the undirected edge list ``a, b, weight``.

    Iteration stops when a pass improves modularity by less than ``min_gain``. A pass that does not
    improve it at all is discarded.
    """
    edges, total_weight = materialize_with_metric(
        _sum_edge_weights(edges), F.sum("weight"), "links"
    )
    if not total_weight:
        return edges.selectExpr("a AS node", "a AS community")

    node_volumes, modularity = _compute_volumes_and_modularity(edges, total_weight)
    contracted = edges
    volumes = node_volumes
    merges = []
    gain = min_gain
    while gain >= min_gain:
        leaders = _choose_merge_leaders(contracted, volumes, total_weight)
        contracted = materialize(
            _sum_edge_weights(contract_edges(contracted, leaders)), "links"
        )
        new_volumes, new_modularity = _compute_volumes_and_modularity(
            contracted, total_weight
        )
        if (gain := new_modularity - modularity) > 0:
            merges.append(leaders)
            volumes, modularity = new_volumes, new_modularity
    if not merges:
        return node_volumes.selectExpr("node", "node AS community")

    members = resolve_final_leaders(merges)
    members_with_volumes = materialize(members.join(node_volumes, "node"), "members")
    refined = _compute_local_moves(edges, members_with_volumes, volumes, total_weight)
    _, new_modularity = _compute_volumes_and_modularity(
        contract_edges(edges, refined), total_weight
    )
    return (refined if new_modularity > modularity else members).toDF(
        "node", "community"
    )


def _sum_edge_weights(edges: DataFrame) -> DataFrame:
    pairs = edges.groupBy(least("a", "b").alias("a"), greatest("a", "b").alias("b"))
    return pairs.agg(F.sum("weight").cast("double").alias("weight"))


def _compute_volumes_and_modularity(
    edges: DataFrame, total_weight: float
) -> tuple[DataFrame, float]:
    """Return normalised weighted degrees (volumes) and the modularity of singleton communities."""
    endpoints = edges.withColumn("node", explode(array("a", "b")))
    volumes = endpoints.groupBy("node").agg(
        (F.sum("weight") / (2 * total_weight)).alias("volume"),
        (expr("sum(IF(a = b, weight, 0))") / (2 * total_weight)).alias("inside"),
    )
    return materialize_with_metric(
        volumes, expr("sum(inside - volume * volume)"), "volumes"
    )


def _choose_merge_leaders(
    edges: DataFrame, volumes: DataFrame, total_weight: float
) -> DataFrame:
    with_volumes = edges
    for endpoint, other_endpoint in (("a", "b"), ("b", "a")):
        endpoint_volumes = volumes.selectExpr(
            f"node AS {endpoint}", f"volume AS {endpoint}_volume"
        )
        with_volumes = skew_safe_join(
            with_volumes,
            endpoint_volumes,
            [endpoint],
            "inner",
            other_endpoint,
            census=edges,
        )
    gain = col("weight") / total_weight - expr("2 * a_volume * b_volume")
    # Raw gain favours large communities. Normalise it so a hub does not absorb all the small ones.
    merge_score = gain / expr("pow(a_volume * b_volume, 0.25)")
    targets = materialize(
        with_volumes.withColumn("appeal", when(col("a") != col("b"), merge_score))
        .selectExpr("stack(2, a, b, b, a) AS (node, other)", "appeal")
        .groupBy("node")
        .agg(F.max(struct("appeal", "other")).alias("best"))
        .selectExpr("node", "IF(best.appeal > 0, best.other, node) AS pick"),
        "picks",
    )
    two_hop_targets = skew_safe_join(
        targets, targets.toDF("pick", "answer"), ["pick"], "inner", "node"
    )
    leader_sql = "IF(answer = node, least(node, pick), pick) AS leader"
    return materialize(two_hop_targets.selectExpr("node", leader_sql), "leaders")


def _compute_local_moves(
    edges: DataFrame, members: DataFrame, volumes: DataFrame, total_weight: float
) -> DataFrame:
    """Assign each node the ``leader`` with the best modularity gain, holding other nodes fixed.

    ``members`` holds each node's current leader and own volume; ``volumes`` holds each community's.
    """
    arcs = edges.filter("a != b").selectExpr(
        "stack(2, a, b, b, a) AS (node, other)", "weight"
    )
    neighbour_leaders = members.selectExpr("node AS other", "leader AS option")
    candidates = materialize(
        skew_safe_join(arcs, neighbour_leaders, ["other"], "inner", "node")
        .select("node", "option", "weight")
        .union(members.selectExpr("node", "leader", "0D"))
        .groupBy("node", "option")
        .agg(F.sum("weight").alias("weight")),
        "options",
    )
    candidate_volumes = volumes.selectExpr("node AS option", "volume AS option_volume")
    with_volumes = skew_safe_join(
        candidates, candidate_volumes, ["option"], "inner", "node"
    )
    volume_without_node = expr("option_volume - IF(option = leader, volume, 0)")
    gain = col("weight") / total_weight - 2 * col("volume") * volume_without_node
    best_moves = (
        skew_safe_join(
            with_volumes, members, ["node"], "inner", "option", census=candidates
        )
        .groupBy("node")
        .agg(F.max(struct(gain, "option"))["option"].alias("leader"))
    )
    return materialize(best_moves, "moved")
