"""Peer groups of hospitals that treat a similar mix of conditions."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import array_position, col, count, expr, lit

from claimstar.operators.clustering import fit_kmeans
from claimstar.operators.frames import drop_nulls
from claimstar.operators.joins import skew_safe_join
from claimstar.operators.numbering import surrogate_key, add_sort_position
from claimstar.runtime.scratch import materialize_with_metric
from claimstar.sources.feeds import Feeds, read_feeds


def hospital_peer_groups(
    feeds: Feeds, num_groups: int = 8, min_claims: int = 20
) -> DataFrame:
    """Cluster hospitals by their share of claims per diagnosis category.

    Groups are numbered from 1 in order of their smallest provider id. ``distance`` is the Euclidean
    distance from a hospital's diagnosis mix to its group's centroid.
    """
    diagnoses = drop_nulls(feeds.current("diagnoses", "category"), "category")
    categories = add_sort_position(
        diagnoses.select("category").distinct(), ["category"], "place"
    )
    category_indices = surrogate_key(categories, "axis", "place", after=-1)
    feature_indices, num_features = materialize_with_metric(
        diagnoses.join(category_indices, "category").selectExpr(
            "diagnosis_code", "INT(axis) AS axis"
        ),
        F.max("axis") + 1,
        "axes",
    )
    claims = drop_nulls(feeds.claims, "provider_id")
    profiles, num_hospitals = materialize_with_metric(
        skew_safe_join(claims, feature_indices, ["diagnosis_code"], "inner")
        .groupBy("provider_id", "axis")
        .count()
        .groupBy("provider_id")
        .agg(
            F.sum("count").alias("total_claims"),
            expr("sort_array(collect_list(struct(axis, count))) AS counts"),
        )
        .filter(col("total_claims") >= min_claims)
        .selectExpr(
            "provider_id",
            "total_claims",
            "counts.axis AS axes",
            "transform(counts, own -> own.count / total_claims) AS weights",
        ),
        count("*"),
        "profiles",
    )
    if not num_hospitals:
        return profiles.drop("axes", "weights").selectExpr(
            "*", "1L AS peer_group", "0D AS distance"
        )

    clustered = fit_kmeans(profiles, num_features, num_groups)
    min_ids = (
        clustered.groupBy("cluster")
        .agg(F.min("provider_id").alias("founder"))
        .collect()
    )
    cluster_order = [
        row.cluster for row in sorted(min_ids, key=lambda row: row.founder)
    ]
    peer_group = array_position(lit(cluster_order), col("cluster")).alias("peer_group")
    return clustered.select("provider_id", "total_claims", peer_group, "distance")


def run_hospital_peer_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster hospitals into eight peer groups by their mix of diagnosis categories."""
    return hospital_peer_groups(read_feeds(spark, data_dir))
