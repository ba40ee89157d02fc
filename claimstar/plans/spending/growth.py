"""Decompose spending growth into claim volume, diagnosis mix and price effects."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import count, expr, struct, year

from claimstar.functions.money import money_sum
from claimstar.operators.frames import drop_nulls
from claimstar.operators.joins import skew_safe_join
from claimstar.sources.feeds import Feeds, current_claims, read_feeds


def decompose_spending_growth(feeds: Feeds) -> DataFrame:
    """Decompose each hospital state's year-over-year payment growth into three factors.

    ``growth_ratio`` is the product of ``volume_ratio`` (claim count), ``mix_ratio`` (current-year
    diagnoses at prior-year mean payments) and ``price_ratio`` (the residual). A diagnosis that is
    new to the state has no prior-year price, so it affects only the mix. Each claim's latest
    submission is included if it has a positive payment, an admission date and a matching hospital.
    A year is reported only if both it and the prior year have such claims.
    """
    latest_claims = current_claims(
        feeds.claims, "provider_id", "diagnosis_code", "admit_date", "avg_payment"
    )
    paid_claims = drop_nulls(latest_claims, "admit_date").filter("avg_payment > 0")
    hospitals = feeds.current("hospitals", "state")
    group_cols = ["state", "diagnosis_code", "year"]
    yearly_totals = (
        skew_safe_join(
            paid_claims,
            hospitals,
            ["provider_id"],
            "inner",
            "claim_id",
            census=feeds.claims,
        )
        .withColumn("year", year("admit_date").cast("long"))
        .groupBy(*group_cols)
        .agg(
            struct(count("*").alias("n"), money_sum("avg_payment").alias("paid")).alias(
                "own"
            )
        )
    )
    # Emit each row for its own year and the next to align consecutive years without a self-join.
    stack_expr = (
        "stack(2, year, own, NULL, year + 1, NULL, own) AS (year, now, earlier)"
    )
    spend_at_prior_prices = (
        "coalesce(now.n * DOUBLE(earlier.paid) / earlier.n, DOUBLE(now.paid))"
    )
    return (
        yearly_totals.selectExpr("state", "diagnosis_code", stack_expr)
        .groupBy(*group_cols)
        .agg(F.max("now").alias("now"), F.max("earlier").alias("earlier"))
        .groupBy("state", "year")
        .agg(
            F.sum("now.n").alias("total_claims"),
            F.sum("now.paid").cast("double").alias("total_payments"),
            expr("DOUBLE(sum(now.paid)) / DOUBLE(sum(earlier.paid))").alias(
                "growth_ratio"
            ),
            expr("sum(now.n) / sum(earlier.n)").alias("volume_ratio"),
            expr(f"DOUBLE(sum(now.paid)) / sum({spend_at_prior_prices})").alias(
                "price_ratio"
            ),
        )
        .filter("volume_ratio IS NOT NULL")
        .withColumn("mix_ratio", expr("growth_ratio / volume_ratio / price_ratio"))
    )


def run_spending_growth_factors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decompose each state's year-over-year payment growth into volume, price and diagnosis mix."""
    return decompose_spending_growth(read_feeds(spark, data_dir))
