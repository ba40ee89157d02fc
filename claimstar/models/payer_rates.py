"""Estimate each payer's effective payment rate, to keep the standard rates up to date."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import count, expr, year

from claimstar.operators.frames import drop_nulls
from claimstar.sources.feeds import current_claims, read_source


def payer_rate_fit(claims: DataFrame) -> DataFrame:
    """Fit payment = rate * charge by least squares for each payer and admission year.

    ``explained_share`` is the uncentred R-squared. Only the latest submission of each claim is
    used, and only if its charge and payment are positive. Regression through the origin has a
    closed-form solution, so it needs just three sums per group.
    """
    latest_df = current_claims(
        claims, "payer_type", "admit_date", "covered_charges", "avg_payment"
    )
    return (
        drop_nulls(latest_df, "payer_type", "admit_date")
        .filter("covered_charges > 0 AND avg_payment > 0")
        .groupBy("payer_type", year("admit_date").cast("long").alias("year"))
        .agg(
            count("*").alias("fitted_claims"),
            expr("sum(covered_charges * covered_charges)").alias("charge_squares"),
            expr("sum(covered_charges * avg_payment)").alias("products"),
            expr("sum(avg_payment * avg_payment)").alias("payment_squares"),
        )
        .filter("fitted_claims >= 2")
        .selectExpr(
            "payer_type",
            "year",
            "fitted_claims",
            "products / charge_squares AS fitted_rate",
            "least(1D, products / charge_squares * products / payment_squares) AS explained_share",
        )
    )


def run_payer_rate_fit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each payer's effective payment rate per year."""
    return payer_rate_fit(read_source(spark, data_dir, "claims"))
