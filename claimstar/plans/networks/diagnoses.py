"""Diagnosis co-occurrence and hospital similarity by diagnosis mix."""

from __future__ import annotations

import math
from fractions import Fraction

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count, expr, product

from claimstar.operators.frames import drop_nulls
from claimstar.operators.itemsets import find_frequent_itemsets
from claimstar.operators.joins import skew_safe_join
from claimstar.operators.neighbours import find_nearest_neighbours
from claimstar.runtime.scratch import materialize, materialize_with_metric
from claimstar.sources.feeds import Feeds, read_feeds, read_source


def frequent_diagnosis_sets(
    feeds: Feeds, min_patients: int = 5, min_share: Fraction = Fraction(1, 1000)
) -> DataFrame:
    """Find frequent itemsets of two or more diagnoses, with support counted in patients.

    ``lift`` is the ratio of observed support to the support expected under independence. A
    patient's basket holds their distinct codes, restricted to those in the diagnoses feed.
    """
    claims = drop_nulls(feeds.claims, "patient_id")
    code_counts = claims.groupBy("diagnosis_code").agg(count("*").alias("uses"))
    known_codes = code_counts.join(feeds["diagnoses"], "diagnosis_code", "left_semi")
    items_by_frequency = (
        "sort_array(collect_set(struct(uses, diagnosis_code))).diagnosis_code AS items"
    )
    baskets, total_patients = materialize_with_metric(
        skew_safe_join(
            claims, materialize(known_codes, "codes"), ["diagnosis_code"], "inner"
        )
        .groupBy("patient_id")
        .agg(expr(items_by_frequency))
        .groupBy("items")
        .agg(count("*").alias("freq")),
        expr("coalesce(sum(freq), 0)"),
        "baskets",
    )
    itemsets = find_frequent_itemsets(
        baskets, max(min_patients, math.ceil(total_patients * min_share))
    )
    singletons = itemsets.filter("size(items) = 1").selectExpr(
        "items[0] AS code", "freq AS alone"
    )
    itemset_members = itemsets.filter("size(items) > 1").selectExpr(
        "sort_array(items) AS items", "freq", "explode(items) AS code"
    )
    expected_support = product(col("alone") / total_patients)
    return (
        itemset_members.join(singletons, "code")
        .groupBy("items", "freq")
        .agg((col("freq") / total_patients / expected_support).alias("lift"))
        .selectExpr(
            "array_join(items, '+') AS codes",
            "BIGINT(size(items)) AS set_size",
            "freq AS patient_count",
            "lift",
        )
    )


def find_similar_hospitals(
    claims: DataFrame, num_peers: int = 5, min_claims: int = 20
) -> DataFrame:
    """Find each hospital's nearest neighbours by cosine similarity of claim counts per diagnosis.

    Hospitals with fewer than ``min_claims`` claims are excluded. The search is approximate: a few
    percent of the returned peers are not true nearest neighbours.
    """
    counts = (
        drop_nulls(claims, "provider_id", "diagnosis_code")
        .groupBy(col("provider_id").alias("id"), col("diagnosis_code").alias("feature"))
        .agg(count("*").alias("weight"))
    )
    neighbours = find_nearest_neighbours(counts, num_peers, min_weight=min_claims)
    return neighbours.toDF("provider_id", "peer_id", "peer_rank", "similarity")


def run_frequent_diagnosis_sets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the combinations of diagnoses that often occur in the same patient."""
    return frequent_diagnosis_sets(read_feeds(spark, data_dir))


def run_similar_hospitals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find each hospital's five closest peers by diagnosis mix."""
    return find_similar_hospitals(read_source(spark, data_dir, "claims"))
