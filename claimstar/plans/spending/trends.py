"""Claim trends: monthly volume changes, submission lag and unbilled payment estimates."""

from __future__ import annotations

from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    desc,
    explode,
    expr,
    greatest,
    lit,
    product,
    sequence,
    try_divide,
    when,
)

from claimstar.functions.dates import month_number_to_date, month_number, month_start
from claimstar.functions.money import as_amount, money_sum
from claimstar.operators.frames import drop_nulls
from claimstar.operators.latest import earliest
from claimstar.runtime.scratch import materialize, materialize_with_metric
from claimstar.sources.feeds import deduplicate_claims, read_source

# A lag's growth gets 50% weight when its base payments equal this share of all billed payments.
_MIN_CREDIBLE_SHARE = 0.01


def month_over_month(claims: DataFrame) -> DataFrame:
    """Return monthly admission counts with month-over-month and year-over-year changes.

    Months with no claims are included. A percent change is null if the baseline month had none.
    """
    month = month_number("admit_date").alias("month")
    counts = materialize(
        drop_nulls(claims, "admit_date").groupBy(month).count(), "months"
    )
    calendar = counts.agg(
        F.min("month").alias("first"), F.max("month").alias("last")
    ).select("first", explode(sequence("first", "last")).alias("month"))
    # Emit each count for its own month, and as the baseline 1 and 12 months later.
    shifted = counts.selectExpr(
        "stack(3, month, count, 0L, 0L, month + 1, 0L, count, 0L, month + 12, 0L, 0L, count)"
        " AS (month, total_claims, month_ago, year_ago)"
    )

    def pct_change(baseline_col: str) -> Column:
        return expr(
            f"try_divide(100D * (total_claims - {baseline_col}), {baseline_col})"
        )

    return (
        calendar.join(shifted, "month", "left")
        .groupBy("first", "month")
        .agg(
            *(coalesce(F.sum(name), lit(0)).alias(name) for name in shifted.columns[1:])
        )
        .select(
            month_number_to_date(col("month")).alias("admit_month"),
            "total_claims",
            expr("IF(month > first, total_claims - month_ago, NULL)").alias(
                "month_change"
            ),
            pct_change("month_ago").alias("month_change_pct"),
            pct_change("year_ago").alias("year_change_pct"),
        )
        .orderBy("admit_month")
    )


def _aggregate_by_submission_lag(claims: DataFrame) -> DataFrame:
    """Count first submissions and sum their exact payments by admission month and lag in months."""
    first_submissions = deduplicate_claims(
        earliest,
        claims,
        ["submitted_at", "feed_pos"],
        ["admit_date", "submitted_at", "avg_payment"],
    )
    lag = month_number(col("submitted_at").cast("date")) - month_number("admit_date")
    return (
        drop_nulls(first_submissions, "admit_date")
        .groupBy(
            month_start("admit_date").alias("admit_month"),
            greatest(lag, lit(0)).alias("lag_months"),
        )
        .agg(
            count("*").alias("total_claims"),
            money_sum("avg_payment").alias("paid"),
            expr("bool_or(admit_date <= DATE(submitted_at)) AS has_happened"),
        )
    )


def claim_lag_triangle(claims: DataFrame) -> DataFrame:
    """Return cumulative payments by admission month and lag in months to first submission.

    ``completion`` for mature months indicates how much of a recent month is likely still unbilled.
    """
    month_window = Window.partitionBy("admit_month")
    cumulative = as_amount(F.sum("paid").over(month_window.orderBy("lag_months")))
    return _aggregate_by_submission_lag(claims).select(
        "admit_month",
        "lag_months",
        "total_claims",
        as_amount(col("paid")).alias("total_payments"),
        cumulative.alias("cumulative_payments"),
        try_divide(cumulative, as_amount(F.sum("paid").over(month_window))).alias(
            "completion"
        ),
    )


def unbilled_payments(claims: DataFrame, as_of: date | None = None) -> DataFrame:
    """Estimate unbilled payments per admission month at the end of the ``as_of`` month.

    The valuation month defaults to the latest month with an admission on or before its submission
    date, so a mistyped year does not shift it. ``billed_later`` is the amount billed since then.

    Uses the chain-ladder method: each month is projected through every later observed lag, using
    development factors from the months that had reached that lag. The longest lags rely on a few
    old, often misdated claims, so a lag's growth is down-weighted as its base payments fall below
    1% of the total.
    """
    month = month_number("admit_month")
    latest_month = F.max(when(col("has_happened"), month))
    triangle, valuation_month = materialize_with_metric(
        _aggregate_by_submission_lag(claims), latest_month, "lags"
    )
    if as_of is not None:
        valuation_month = as_of.year * 12 + as_of.month - 1
    with_age = triangle.withColumn(
        "age", lit(valuation_month).cast("long") - month
    ).filter("age >= 0")

    # A payment adds to its own lag's growth, and to the base of each later lag that its month has
    # reached. The windows below have one row per lag or month, so the date range bounds their size.
    deltas = "stack(3, lag_months, paid, NULL, lag_months + 1, NULL, paid, age + 1, NULL, -paid)"
    added = as_amount(col("added"))
    base = as_amount(F.sum("joins").over(Window.orderBy("lag")))
    threshold = _MIN_CREDIBLE_SHARE * as_amount(
        F.sum("added").over(Window.partitionBy())
    )
    development_factors = (
        with_age.filter("lag_months <= age")
        .selectExpr(f"{deltas} AS (lag, added, joins)")
        .groupBy("lag")
        .agg(F.sum("added").alias("added"), F.sum("joins").alias("joins"))
        .select(
            (col("lag") - 1).alias("age"),
            (1 + try_divide(added * base, base**2 + threshold**2)).alias("growth"),
        )
    )

    def sum_paid_where(condition: str) -> Column:
        return as_amount(expr(f"sum(paid) FILTER (WHERE {condition})"))

    cumulative_factor = coalesce(
        product("growth").over(Window.orderBy(desc("age"))), lit(1.0)
    )
    return (
        with_age.groupBy("admit_month", "age")
        .agg(
            sum_paid_where("lag_months <= age").alias("billed"),
            sum_paid_where("lag_months > age").alias("billed_later"),
        )
        .unionByName(development_factors, allowMissingColumns=True)
        .withColumn("expected_later", col("billed") * (cumulative_factor - 1))
        .filter("admit_month IS NOT NULL")
        .drop("age", "growth")
        .orderBy("admit_month")
    )


def run_month_over_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report month-over-month and year-over-year changes in claim volume."""
    return month_over_month(read_source(spark, data_dir, "claims"))


def run_claim_lag_triangle(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report cumulative payments by admission month and submission lag."""
    return claim_lag_triangle(read_source(spark, data_dir, "claims"))


def run_unbilled_payments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the payments still to be billed for recent admission months."""
    return unbilled_payments(read_source(spark, data_dir, "claims"))
