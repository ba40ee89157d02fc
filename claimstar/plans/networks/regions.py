"""Referral regions: communities of hospitals that share patients."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, collect_list, count, expr, lit

from claimstar.operators.communities import detect_communities
from claimstar.operators.frames import drop_nulls
from claimstar.operators.joins import skew_safe_join
from claimstar.runtime.scratch import materialize
from claimstar.sources.feeds import Feeds, read_feeds

# Maximum hospitals per patient for pairwise edges, which gives at most eight edges per visit.
MAX_PAIRED_HOSPITALS = 16


def shared_visits(feeds: Feeds) -> DataFrame:
    """Return distinct ``patient_id, provider_id`` pairs for patients seen at multiple hospitals.

    Only hospitals in the hospitals feed are included. ``hospitals`` is their count per patient.
    """
    known_providers = feeds["hospitals"].select("provider_id").distinct()
    visits = materialize(
        skew_safe_join(
            drop_nulls(feeds.claims, "patient_id"),
            known_providers,
            ["provider_id"],
            "left_semi",
        )
        .select("patient_id", "provider_id")
        .distinct(),
        "visits",
    )
    hospital_counts = visits.groupBy("patient_id").agg(count("*").alias("hospitals"))
    shared_patients = hospital_counts.filter("hospitals > 1")
    return skew_safe_join(
        visits, shared_patients, ["patient_id"], "inner", "provider_id"
    )


def build_shared_patient_edges(visits: DataFrame) -> DataFrame:
    """Build unit-weight edges ``a, b, weight`` that connect all of each patient's hospitals.

    Hospitals are connected pairwise. A patient with more than ``MAX_PAIRED_HOSPITALS``, such as a
    placeholder id, instead becomes a graph node with an edge to each hospital.
    """
    visit_nodes = visits.withColumn("a", expr("'H' || provider_id"))
    within_pair_limit = col("hospitals") <= MAX_PAIRED_HOSPITALS
    pairwise_edges = (
        visit_nodes.filter(within_pair_limit)
        .withColumn("own", collect_list("a").over(Window.partitionBy("patient_id")))
        .selectExpr("a", "explode(own) AS b")
        .filter("a < b")
    )
    patient_edges = visit_nodes.filter(~within_pair_limit).selectExpr(
        "a", "'P' || patient_id"
    )
    return pairwise_edges.union(patient_edges).withColumn("weight", lit(1))


def detect_referral_regions(feeds: Feeds) -> DataFrame:
    """Assign each hospital in the feed to a region, identified by its smallest provider id.

    ``shared_patients`` counts the hospital's patients who were also seen elsewhere, and
    ``local_share`` is the fraction of them seen at another hospital in the same region. A hospital
    with no shared patients forms a singleton region.
    """
    visits = materialize(shared_visits(feeds), "shared-visits")
    members = (
        detect_communities(build_shared_patient_edges(visits))
        .filter("startswith(node, 'H')")
        .selectExpr(
            "try_cast(substring(node, 2) AS BIGINT) AS provider_id", "community"
        )
    )
    regions = members.groupBy("community").agg(
        F.min("provider_id").alias("region_id"), count("*").alias("region_size")
    )
    hospital_regions = skew_safe_join(
        members, regions, ["community"], "inner", "provider_id"
    )
    region_visits = materialize(
        skew_safe_join(
            visits.drop("hospitals"),
            hospital_regions,
            ["provider_id"],
            "inner",
            "patient_id",
        ),
        "located-visits",
    )
    join_keys = ["patient_id", "region_id"]
    hospital_counts = region_visits.groupBy(*join_keys).agg(
        count("*").alias("hospitals")
    )
    sharing_stats = (
        skew_safe_join(
            region_visits, hospital_counts, join_keys, "inner", "provider_id"
        )
        .groupBy("provider_id", "region_id", "region_size")
        .agg(
            expr("count(*) AS shared_patients"),
            expr("avg(INT(hospitals > 1)) AS local_share"),
        )
    )
    return (
        feeds.current("hospitals", "hospital_name", "state")
        .join(sharing_stats, "provider_id", "left")
        .withColumn("region_id", coalesce("region_id", "provider_id"))
        .fillna({"region_size": 1, "shared_patients": 0})
    )


def run_referral_regions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group hospitals into referral regions by community detection on shared patients."""
    return detect_referral_regions(read_feeds(spark, data_dir))
