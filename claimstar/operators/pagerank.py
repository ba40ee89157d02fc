"""Weighted PageRank with a guaranteed relative error bound for every node."""

from __future__ import annotations

from collections.abc import Callable, Sequence
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr

from claimstar.operators.frames import union_all
from claimstar.operators.joins import skew_safe_join
from claimstar.operators.skew import SALT_COLUMN, HotKeys
from claimstar.runtime.scratch import materialize, materialize_with_metric

_STEPS_PER_CHECK = 8

# An adjacency matrix factored into a product of ``source, target, weight`` tables. In this form, a
# dense block of edges between two groups of nodes needs only one row per node.
MatrixProduct = Sequence[DataFrame]


def sum_edge_weights(products: Sequence[MatrixProduct], endpoint: str) -> DataFrame:
    """Return the ``total`` edge weight per ``node``, by ``endpoint`` (``source`` or ``target``)."""
    other_endpoint = "target" if endpoint == "source" else "source"

    def sum_by_node(edges: DataFrame) -> DataFrame:
        return edges.groupBy(col(endpoint).alias("node")).agg(
            F.sum("weight").alias("total")
        )

    def apply_factor(acc: DataFrame, factor: DataFrame) -> DataFrame:
        totals = sum_by_node(acc).toDF(other_endpoint, "total")
        joined = skew_safe_join(factor, totals, [other_endpoint], "inner", endpoint)
        return joined.withColumn("weight", expr("weight * total")).drop("total")

    chains = (
        product if endpoint == "target" else product[::-1] for product in products
    )
    return sum_by_node(union_all(reduce(apply_factor, chain) for chain in chains))


def pagerank(
    nodes: DataFrame,
    edges: DataFrame,
    factored_edges: MatrixProduct = (),
    damping: float = 0.85,
    tolerance: float = 0.001,
) -> DataFrame:
    """Compute the ``score`` of each distinct ``node`` from ``source, target, weight`` edges.

    The weights of ``factored_edges`` are added to those of ``edges``. Each combined weight must be
    non-negative.

    Scores sum to 1. A dangling node (no outgoing edges) distributes its score evenly to all nodes.

    Teleportation and dangling nodes contribute equally to every node, so the scores are
    proportional to the solution of ``mass = 1 + damping * inflow``. This avoids a global sum
    between iterations. Mass increases monotonically, and the largest gain in an iteration bounds
    every node's error relative to its final mass.
    """
    products = [[edges], factored_edges] if factored_edges else [[edges]]
    outflow = (
        sum_edge_weights(products, "source")
        .filter("total > 0")
        .toDF("source", "outflow")
    )

    def build_steps(product: MatrixProduct) -> list[Callable[[DataFrame], DataFrame]]:
        first_factor = skew_safe_join(
            product[0], outflow, ["source"], "inner", spread_by="target"
        )
        transitions = first_factor.withColumn(
            "weight", col("weight") / col("outflow") * damping
        )
        return [
            _build_propagation_step(transitions, product[0], 1),
            *(_build_propagation_step(factor, factor, 0) for factor in product[1:]),
        ]

    step_chains = list(map(build_steps, products))

    def run_iteration(inflow: DataFrame) -> DataFrame:
        flows = [
            reduce(lambda flow, step: step(flow), chain, inflow)
            for chain in step_chains
        ]
        return _sum_flows_by_node(union_all(flows)) if factored_edges else flows[0]

    inflow, max_gain = nodes.selectExpr("node", "0D AS inflow", "1D AS gain"), float(
        "inf"
    )
    while max_gain is not None and max_gain > tolerance / (1 + tolerance):
        # With factored edges each iteration reads its input twice, so materialize every iteration.
        for _ in range(1 if factored_edges else _STEPS_PER_CHECK):
            inflow = run_iteration(inflow)
        inflow, max_gain = materialize_with_metric(inflow, F.max("gain"), "inflow")

    unnormalized = nodes.join(inflow, "node", "left").selectExpr(
        "node", "1 + nvl(inflow, 0) AS mass"
    )
    masses, total_mass = materialize_with_metric(unnormalized, F.sum("mass"), "masses")
    return masses.select("node", (col("mass") / total_mass).alias("score"))


def _sum_flows_by_node(flows: DataFrame) -> DataFrame:
    return flows.groupBy("node").agg(
        expr("sum(inflow) AS inflow"), expr("sum(gain) AS gain")
    )


def _build_propagation_step(
    edges: DataFrame, census: DataFrame, base_mass: int
) -> Callable[[DataFrame], DataFrame]:
    """Build a step that propagates each source's ``base_mass + inflow`` and ``gain`` along edges."""
    hot_keys = HotKeys.find(census.withColumnRenamed("source", "node"), ["node"])
    transitions = edges.selectExpr("source AS node", "target", "weight")
    transitions = materialize(
        hot_keys.scatter(transitions, "target") if hot_keys else transitions, "shares"
    )

    def propagate(inflow: DataFrame) -> DataFrame:
        source_inflow = (hot_keys.replicate(inflow) if hot_keys else inflow).hint(
            "shuffle_hash"
        )
        contributions = transitions.join(
            source_inflow, ["node", SALT_COLUMN] if hot_keys else ["node"], "left"
        ).selectExpr(
            "target AS node",
            f"weight * ({base_mass} + nvl(inflow, 0)) AS inflow",
            "weight * gain AS gain",
        )
        return _sum_flows_by_node(contributions)

    return propagate
