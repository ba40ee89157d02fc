"""Connected components and PageRank on the graph of patient transfers between hospitals.

A placeholder patient id used by every hospital would pair all hospitals with each other on every
day. Claims for such hot keys are therefore aggregated into one calendar per hospital. Hospitals
with identical calendars form an equivalence class (the ``kind`` column), and transfers are matched
and counted between classes.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_distinct,
    expr,
    greatest,
    least,
    struct,
)

from claimstar.operators.components import connected_components
from claimstar.operators.frames import drop_nulls
from claimstar.operators.joins import fan_out_join, skew_safe_join
from claimstar.operators.pagerank import pagerank, sum_edge_weights
from claimstar.operators.skew import HotKeys
from claimstar.operators.temporal import prune_isolated_intervals
from claimstar.runtime.scratch import materialize, materialize_with_metric
from claimstar.sources.feeds import read_source

# Class-level transfers are expanded to hospital-level edges if no class exceeds this size.
_SMALL_CLASS_SIZE = 2


def _filter_transfer_candidates(claims: DataFrame) -> DataFrame:
    """Keep claims close enough in time to another of the same patient to be part of a transfer."""
    date_cols = ("admit_date", "discharge_date")
    id_cols = ("patient_id", "provider_id")
    stays = drop_nulls(claims, *id_cols).select(*id_cols, *date_cols)
    candidates = prune_isolated_intervals(
        stays, "patient_id", least(*date_cols), greatest(*date_cols) + 1
    )
    return materialize(candidates, "moves")


def _explode_discharge_days(stays: DataFrame) -> DataFrame:
    """Explode each discharge into one row per day on which an admission counts as a transfer."""
    day_expr = "explode(array(discharge_date, discharge_date + 1)) AS day"
    return drop_nulls(stays, "discharge_date").selectExpr(
        "patient_id", "provider_id AS source", day_expr
    )


def _select_admissions(stays: DataFrame) -> DataFrame:
    admissions = drop_nulls(stays, "admit_date")
    return admissions.selectExpr(
        "patient_id", "provider_id AS target", "admit_date AS day"
    )


def _match_transfers(stays: DataFrame) -> DataFrame:
    """Match admissions to discharges from another hospital on the same or the previous day.

    Returns ``patient_id, source, target``. Joining on both patient and day avoids generating pairs
    outside the transfer window.
    """
    discharges = _explode_discharge_days(stays)
    admissions = _select_admissions(stays).distinct()
    joined = fan_out_join(
        discharges.distinct(),
        admissions,
        ["patient_id", "day"],
        "source",
        census=discharges,
    )
    return joined.filter("source != target").drop("day")


def _build_equivalence_classes(stays: DataFrame) -> tuple[DataFrame, DataFrame, int]:
    """Group the hospitals of a few hot-key patients into classes with identical calendars.

    Each class is identified by its smallest provider id. Returns the class membership
    (``node, kind, size``), the calendars of outgoing (``leaving``) and incoming (``coming``)
    transfer days per ``patient_id`` and ``kind``, and the size of the largest class.
    """
    discharge_dates = "sort_array(collect_set(discharge_date))"
    calendars = materialize(
        stays.groupBy("patient_id", col("provider_id").alias("node")).agg(
            expr(
                f"array_union({discharge_dates}, transform({discharge_dates}, day -> day + 1)) AS leaving"
            ),
            expr("sort_array(collect_set(admit_date)) AS coming"),
        ),
        "calendars",
    )
    calendar_json = (
        "to_json(sort_array(collect_list(struct(patient_id, leaving, coming))))"
    )
    digests = calendars.groupBy("node").agg(
        expr(f"sha2({calendar_json}, 256) AS digest")
    )
    classes = digests.groupBy("digest").agg(
        F.min("node").alias("kind"), count("*").alias("size")
    )
    members, max_class_size = materialize_with_metric(
        skew_safe_join(digests, classes, ["digest"], "inner", "node").drop("digest"),
        F.max("size"),
        "kinds",
    )
    class_calendars = calendars.join(members.filter("node = kind"), "node").drop(
        "node", "size"
    )
    return members, materialize(class_calendars, "calendars"), max_class_size


def _find_class_transfers(calendars: DataFrame) -> DataFrame:
    """Find distinct ``patient_id, source, target`` transfers between classes, including self-loops.

    A patient's classes are joined per day, or once on full calendars if that yields fewer pairs.
    """
    days = calendars.selectExpr(
        "patient_id", "explode(array_union(leaving, coming)) AS day"
    )
    daily_cost = (
        days.groupBy("patient_id", "day")
        .count()
        .selectExpr("patient_id", "pow(count, 2) AS n")
    )
    negated_calendar_cost = (
        calendars.groupBy("patient_id")
        .count()
        .selectExpr("patient_id", "-pow(count, 2)")
    )
    join_strategy = (
        daily_cost.union(negated_calendar_cost)
        .groupBy("patient_id")
        .agg(expr("sum(n) > 0 AS crowded"))
    )
    flagged_calendars = materialize(
        skew_safe_join(calendars, join_strategy, ["patient_id"], "inner", "kind"),
        "days",
    )

    def build_join_side(endpoint: str, days_col: str) -> DataFrame:
        return flagged_calendars.selectExpr(
            "patient_id",
            f"kind AS {endpoint}",
            f"IF(crowded, {days_col}, NULL) AS {days_col}",
            f"explode(IF(crowded, array(DATE '1970-01-01'), {days_col})) AS day",
        )

    joined = fan_out_join(
        build_join_side("source", "leaving"),
        build_join_side("target", "coming"),
        ["patient_id", "day"],
        "source",
    )
    transfers = joined.filter("leaving IS NULL OR arrays_overlap(leaving, coming)")
    return transfers.select("patient_id", "source", "target").distinct()


def _find_route_transfers(routes: DataFrame, calendars: DataFrame) -> DataFrame:
    """Find class transfers on the given ``source, target`` routes without generating all pairs."""
    outgoing = calendars.selectExpr("patient_id", "kind AS source", "leaving")
    incoming = calendars.selectExpr(
        "patient_id AS arriving", "kind AS target", "coming"
    )
    outgoing_routes = skew_safe_join(routes, outgoing, ["source"], "inner", "target")
    return (
        skew_safe_join(
            outgoing_routes, incoming, ["target"], "inner", "source", census=routes
        )
        .filter("patient_id = arriving AND arrays_overlap(leaving, coming)")
        .select("patient_id", "source", "target")
    )


def _lookup_endpoints(
    pairs: DataFrame, lookup: DataFrame, endpoints: tuple[str, str], how: str
) -> DataFrame:
    """Join both endpoints to a two-column lookup table, adding values as ``<endpoint>_found``."""
    joined = pairs
    for endpoint, other_endpoint in (endpoints, endpoints[::-1]):
        endpoint_lookup = lookup.toDF(endpoint, f"{endpoint}_found")
        joined = skew_safe_join(
            joined, endpoint_lookup, [endpoint], how, other_endpoint, census=pairs
        )
    return joined


def _count_patients_per_pair(transfers: DataFrame) -> DataFrame:
    """Count distinct transferred patients per undirected pair, as ``a, b, patients``."""
    endpoints = least("source", "target").alias("a"), greatest(
        "source", "target"
    ).alias("b")
    return transfers.groupBy(*endpoints).agg(
        count_distinct("patient_id").alias("patients")
    )


def _explode_endpoints(edges: DataFrame) -> DataFrame:
    return edges.selectExpr("explode(array(a, b)) AS node", "1L AS links")


def _build_edges_and_degrees(
    stays: DataFrame, min_patients: int
) -> tuple[DataFrame, DataFrame]:
    """Build connectivity-preserving edges ``a, b`` and ``node, links`` rows that sum to degrees."""
    meets_threshold = col("patients") >= min_patients
    hot_keys = HotKeys.find(stays, ["patient_id"])
    if not hot_keys:
        edges = materialize(
            _count_patients_per_pair(_match_transfers(stays)).filter(meets_threshold),
            "links",
        )
        return edges, _explode_endpoints(edges)

    regular_stays, hot_stays = hot_keys.split(stays)
    members, calendars, _ = _build_equivalence_classes(hot_stays)
    pair_counts = materialize(
        _count_patients_per_pair(_match_transfers(regular_stays)), "exchanges"
    )
    pairs = materialize(
        _lookup_endpoints(
            pair_counts, members.select("node", "kind"), ("a", "b"), "left"
        ),
        "exchanges",
    )
    # The hottest min_patients - 1 patients cannot reach the threshold on their own, so only check
    # them against routes that other patients took.
    other_calendars, hottest_calendars = hot_keys.heaviest(min_patients - 1).split(
        calendars
    )
    other_transfers = materialize(_find_class_transfers(other_calendars), "transfers")
    routes = other_transfers.select("source", "target").union(
        pairs.select("a_found", "b_found").dropna()
    )
    bidirectional_routes = routes.selectExpr(
        "stack(2, source, target, target, source) AS (source, target)"
    )
    hottest_transfers = _find_route_transfers(
        materialize(bidirectional_routes.distinct(), "routes"), hottest_calendars
    )
    class_pair_counts = materialize(
        _count_patients_per_pair(other_transfers.union(hottest_transfers))
        .selectExpr(
            "stack(2, a, b, b, a) AS (a_found, b_found)", "patients AS hot_patients"
        )
        .distinct(),
        "exchanges",
    )

    class_keys = ["a_found", "b_found"]
    class_meets_threshold = col("hot_patients") >= min_patients
    hospital_edges = materialize(
        skew_safe_join(pairs, class_pair_counts, class_keys, "left", struct("a", "b"))
        .fillna({"hot_patients": 0})
        .withColumn("patients", expr("patients + hot_patients"))
        .filter(meets_threshold & ~class_meets_threshold)
        .select("a", "b"),
        "links",
    )
    class_edges = class_pair_counts.filter(class_meets_threshold).select(*class_keys)
    class_sizes = members.filter("node = kind").selectExpr("kind AS b_found", "size")
    degrees_by_class = (
        skew_safe_join(class_edges, class_sizes, ["b_found"], "inner", "a_found")
        .groupBy(col("a_found").alias("kind"))
        .agg(expr("sum(size - INT(a_found = b_found)) AS links"))
    )
    member_degrees = materialize(
        skew_safe_join(members, degrees_by_class, ["kind"], "inner", "node"), "blocks"
    )
    connectivity_edges = hospital_edges.union(class_edges).union(
        member_degrees.select("node", "kind")
    )
    return connectivity_edges, _explode_endpoints(hospital_edges).union(
        member_degrees.select("node", "links")
    )


def _get_hospital_nodes(claims: DataFrame) -> DataFrame:
    return (
        drop_nulls(claims, "provider_id").selectExpr("provider_id AS node").distinct()
    )


def find_transfer_networks(claims: DataFrame, min_patients: int = 2) -> DataFrame:
    """Group hospitals into connected components, each identified by its smallest provider id.

    Two hospitals share an edge if at least ``min_patients`` distinct patients were transferred
    between them, in either direction.
    """
    edges, partial_degrees = _build_edges_and_degrees(
        _filter_transfer_candidates(claims), min_patients
    )
    return (
        connected_components(_get_hospital_nodes(claims), edges)
        .join(
            partial_degrees.groupBy("node").agg(F.sum("links").alias("links")),
            "node",
            "left",
        )
        .fillna({"links": 0})
        .toDF("provider_id", "network_id", "network_size", "direct_links")
    )


def _aggregate_transfer_weights(transfers: DataFrame) -> DataFrame:
    weights = transfers.groupBy("source", "target").agg(count_distinct("patient_id"))
    return materialize(weights.toDF("source", "target", "weight"), "transfers")


def _build_pagerank_edges(stays: DataFrame) -> tuple[DataFrame, list[DataFrame]]:
    """Build edges weighted by the number of patients transferred per pair of hospitals.

    Returns the direct edges and a possibly empty list of factors (hospital to class, class to
    class, class to hospital) whose product adds to their weights.
    """
    hot_keys = HotKeys.find(stays, ["patient_id"])
    if not hot_keys:
        return _aggregate_transfer_weights(_match_transfers(stays)), []
    regular_stays, hot_stays = hot_keys.split(stays)
    members, calendars, max_class_size = _build_equivalence_classes(hot_stays)
    direct_edges = _aggregate_transfer_weights(_match_transfers(regular_stays))
    class_edges = _aggregate_transfer_weights(_find_class_transfers(calendars))
    if max_class_size <= _SMALL_CLASS_SIZE:
        endpoints = ("source", "target")
        member_pairs = _lookup_endpoints(
            class_edges, members.select("kind", "node"), endpoints, "inner"
        )
        expanded_edges = member_pairs.selectExpr(
            "source_found AS source", "target_found AS target", "weight"
        )
        return (
            materialize(
                direct_edges.union(expanded_edges.filter("source != target")),
                "transfers",
            ),
            [],
        )

    # The factors imply self-loops on hospitals, so cancel them with negative-weight edges.
    self_loops = class_edges.filter("source = target").selectExpr(
        "source AS kind", "weight"
    )
    member_loops = skew_safe_join(members, self_loops, ["kind"], "inner", "node")
    return materialize(
        direct_edges.union(member_loops.selectExpr("node", "node", "-weight")),
        "transfers",
    ), [
        members.selectExpr("node AS source", "kind AS target", "1L AS weight"),
        class_edges,
        members.selectExpr("kind AS source", "node AS target", "1L AS weight"),
    ]


def rank_transfer_hubs(claims: DataFrame) -> DataFrame:
    """Compute each hospital's incoming transfers and PageRank, weighted by patients transferred.

    A hospital scores high if it receives transfers from hospitals that themselves receive many.
    """
    edges, edge_factors = _build_pagerank_edges(_filter_transfer_candidates(claims))
    incoming_weights = sum_edge_weights(
        [[edges], edge_factors] if edge_factors else [[edges]], "target"
    )
    return (
        pagerank(
            materialize(_get_hospital_nodes(claims), "hospitals"), edges, edge_factors
        )
        .join(incoming_weights, "node", "left")
        .selectExpr(
            "node AS provider_id",
            "coalesce(total, 0) AS transfers_in",
            "score AS hub_score",
        )
    )


def run_transfer_networks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group hospitals into networks connected by repeated patient transfers."""
    return find_transfer_networks(read_source(spark, data_dir, "claims"))


def run_transfer_hub_rank(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank hospitals by their importance as transfer destinations."""
    return rank_transfer_hubs(read_source(spark, data_dir, "claims"))
