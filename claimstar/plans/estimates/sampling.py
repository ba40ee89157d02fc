"""Reproducible stratified sampling of claims for manual audit."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import count, lit, xxhash64

from claimstar.operators.frames import drop_nulls
from claimstar.operators.ranking import top_n_per_group
from claimstar.runtime.scratch import materialize
from claimstar.sources.feeds import current_claims, read_source


def audit_sample(claims: DataFrame, per_hospital: int = 30, seed: int = 0) -> DataFrame:
    """Sample up to ``per_hospital`` claims per hospital, weighted to represent all of its claims.

    The claims with the lowest seeded hash of their id are selected, so sampling is uniform within
    each hospital. The same input and seed give the same sample regardless of partitioning.
    """
    current = current_claims(claims, "provider_id", "avg_payment")
    population = materialize(drop_nulls(current, "provider_id"), "population")
    hash_order = [xxhash64(lit(seed), "claim_id"), "claim_id"]
    sample = top_n_per_group(
        population, ["provider_id"], hash_order, per_hospital, "draw_no", "claim_id"
    )
    claim_counts = population.groupBy("provider_id").agg(
        count("*").alias("hospital_claims")
    )
    return sample.join(claim_counts, "provider_id").selectExpr(
        "provider_id",
        "draw_no",
        "claim_id",
        "avg_payment",
        "hospital_claims",
        f"hospital_claims / least(hospital_claims, {per_hospital}) AS sample_weight",
    )


def run_audit_sample(spark: SparkSession, data_dir: str) -> DataFrame:
    """Draw a reproducible random sample of 30 claims per hospital."""
    return audit_sample(read_source(spark, data_dir, "claims"))
