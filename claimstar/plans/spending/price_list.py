"""Hospital charges and payments per diagnosis, with small-cell suppression."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import count, count_distinct, expr, when

from claimstar.functions.money import money_sum, rounded_mean
from claimstar.operators.frames import drop_nulls
from claimstar.operators.joins import skew_safe_join
from claimstar.runtime.scratch import materialize
from claimstar.sources.feeds import current_claims, read_source


def build_hospital_price_list(claims: DataFrame, min_patients: int = 11) -> DataFrame:
    """Return claim count, patient count, mean charge and mean payment per hospital and diagnosis.

    A hospital's diagnoses with fewer than ``min_patients`` distinct patients are pooled with its
    claims that have no diagnosis into one row with a null code. If that row is still below the
    threshold, it is flagged as ``withheld`` and its metrics are null. Each claim's latest
    submission is included if it has a provider ID and a patient ID.
    """
    group_cols = ["provider_id", "diagnosis_code"]
    latest_claims = current_claims(
        claims, *group_cols, "patient_id", "covered_charges", "avg_payment"
    )
    valid_claims = materialize(
        drop_nulls(latest_claims, "provider_id", "patient_id"), "bills"
    )
    n_patients = count_distinct("patient_id")
    reportable_groups = materialize(
        valid_claims.groupBy(*group_cols)
        .agg((n_patients >= min_patients).alias("large"))
        .filter("large"),
        "cells",
    )

    def suppress_if_small(metric: Column) -> Column:
        return when(n_patients >= min_patients, metric)

    def reportable_mean(amount_col: str) -> Column:
        return suppress_if_small(
            rounded_mean(money_sum(amount_col), count(amount_col), places=2)
        )

    return (
        skew_safe_join(
            valid_claims, reportable_groups, group_cols, spread_by="claim_id"
        )
        .groupBy(
            "provider_id",
            expr("IF(large, diagnosis_code, NULL)").alias("diagnosis_code"),
        )
        .agg(
            (n_patients < min_patients).alias("withheld"),
            suppress_if_small(count("*")).alias("total_claims"),
            suppress_if_small(n_patients).alias("patient_count"),
            reportable_mean("covered_charges").alias("avg_covered_charge"),
            reportable_mean("avg_payment").alias("avg_payment"),
        )
    )


def run_hospital_price_list(spark: SparkSession, data_dir: str) -> DataFrame:
    """List mean charges and payments per hospital and diagnosis, pooling small patient groups."""
    return build_hospital_price_list(read_source(spark, data_dir, "claims"))
