"""Payment analysis: payer gaps, variance from standard rates, outliers and spend concentration."""

from __future__ import annotations

from fractions import Fraction

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, expr, lit, struct, try_divide, when

from claimstar.functions.money import to_cents, to_dollars, money_sum
from claimstar.functions.rules import PAYERS, expected_cents
from claimstar.operators.frames import drop_nulls
from claimstar.operators.joins import skew_safe_join
from claimstar.operators.numbering import add_prefix_sum
from claimstar.operators.ranking import exact_quantiles
from claimstar.runtime.scratch import materialize, materialize_with_metric
from claimstar.sources.feeds import Feeds, current_claims, read_feeds, read_source

_PAYER_MEAN_COLUMNS = dict(
    zip(
        PAYERS,
        ("medicare_mean", "medicaid_mean", "private_mean", "self_pay_mean"),
        strict=True,
    )
)


def payer_gap_by_diagnosis(feeds: Feeds) -> DataFrame:
    """Pivot the four payers' mean payments per known diagnosis, with the private-to-Medicare ratio.

    ``total_claims`` includes claims from other payers. A payer's mean is null if it has no non-null
    payments.
    """

    def payer_mean(payer: str) -> Column:
        return F.max(when(col("payer_type") == payer, col("mean")))

    mean_payment = try_divide(
        money_sum("avg_payment").cast("double"), count("avg_payment")
    )
    return (
        feeds.claims.groupBy("diagnosis_code", "payer_type")
        .agg(count("*").alias("claims"), mean_payment.alias("mean"))
        .groupBy("diagnosis_code")
        .agg(
            F.sum("claims").alias("total_claims"),
            *(
                payer_mean(payer).alias(name)
                for payer, name in _PAYER_MEAN_COLUMNS.items()
            ),
        )
        .join(feeds.current("diagnoses", "diagnosis_name"), "diagnosis_code")
        .select(
            "diagnosis_code",
            "diagnosis_name",
            "total_claims",
            *_PAYER_MEAN_COLUMNS.values(),
        )
        .withColumn("private_to_medicare", try_divide("private_mean", "medicare_mean"))
    )


def payment_variance_by_hospital(
    claims: DataFrame, tolerance_pct: int = 15
) -> DataFrame:
    """Sum expected and actual payments per hospital and payer, and count out-of-tolerance claims.

    Each claim's latest submission is included if it has a payment, a positive charge and a payer
    with a standard rate. A payment exactly on a tolerance bound is neither underpaid nor overpaid.
    """
    priced_claims = claims.withColumns(
        {
            "expected": when(
                col("covered_charges") > 0,
                expected_cents("covered_charges", col("payer_type")),
            ),
            "paid": to_cents("avg_payment"),
        }
    )
    latest_claims = current_claims(
        priced_claims, "provider_id", "payer_type", "expected", "paid"
    )
    return (
        drop_nulls(latest_claims, "provider_id", "expected", "paid")
        .groupBy("provider_id", "payer_type")
        .agg(
            count("*").alias("total_claims"),
            to_dollars(F.sum("expected")).alias("expected_total"),
            to_dollars(F.sum("paid")).alias("paid_total"),
            expr(
                f"count_if(paid * 100 < expected * {100 - tolerance_pct}) AS underpaid_claims"
            ),
            expr(
                f"count_if(paid * 100 > expected * {100 + tolerance_pct}) AS overpaid_claims"
            ),
        )
    )


def find_payment_outliers(
    claims: DataFrame, min_peers: int = 10, iqr_factor: int = 3
) -> DataFrame:
    """Return claims whose payment exceeds ``Q3 + iqr_factor * IQR`` for their peer group.

    Peer groups are defined by diagnosis and payer. Quartiles are exact and not interpolated.
    """
    peer_cols = ["diagnosis_code", "payer_type"]
    payments = drop_nulls(claims, "avg_payment", *peer_cols).withColumn(
        "paid", to_cents("avg_payment")
    )
    probabilities = {"lower": Fraction(1, 4), "upper": Fraction(3, 4)}
    quartiles = exact_quantiles(
        payments, peer_cols, "paid", probabilities, spread_by="feed_pos"
    )
    eligible_groups = materialize(
        quartiles.filter(col("group_rows") >= min_peers), "quartiles"
    )
    return (
        skew_safe_join(payments, eligible_groups, peer_cols, "inner")
        .filter(col("paid") > col("upper") + expr("upper - lower") * iqr_factor)
        .select(
            "feed_pos",
            "claim_id",
            "provider_id",
            *peer_cols,
            "avg_payment",
            to_dollars(col("lower")).alias("lower_quartile"),
            to_dollars(col("upper")).alias("upper_quartile"),
        )
    )


def compute_patient_spend_concentration(claims: DataFrame) -> DataFrame:
    """Return total payments and cumulative share per patient spend percentile, highest spend first.

    Every patient ID in the claims counts as a patient. Patients with equal spend are
    interchangeable, so only distinct spend values are ranked. Each value covers a range of ranks,
    which is then split across the percentiles it overlaps.
    """
    min_spend = F.min("spend").alias("lowest")
    spend_sum = expr("sum(CAST(spend AS DECIMAL(20)) * patients)").alias("paid")
    spend_histogram, (n_patients, total_spend) = materialize_with_metric(
        drop_nulls(claims, "patient_id")
        .groupBy("patient_id")
        .agg(F.sum(to_cents("coalesce(avg_payment, 0)")).alias("spend"))
        .groupBy("spend")
        .agg(count("*").alias("patients")),
        struct(F.sum("patients"), spend_sum),
        "spends",
    )
    ranked = add_prefix_sum(spend_histogram, -col("spend"), col("patients"), "costlier")
    percentiles = (
        _allocate_to_percentiles(ranked, n_patients or 1)
        .groupBy("percentile")
        .agg(
            struct(F.sum("patients").alias("patients"), min_spend, spend_sum).alias(
                "figures"
            )
        )
    )
    # Explode each percentile through 100 to compute the running total without a global window.
    return (
        percentiles.selectExpr(
            "*", "explode(sequence(percentile, 100)) AS spend_percentile"
        )
        .groupBy("spend_percentile")
        .agg(
            expr("max(IF(percentile = spend_percentile, figures, NULL)) AS own"),
            F.sum("figures.paid").cast("double").alias("paid_so_far"),
        )
        .filter("own IS NOT NULL")
        .select(
            "spend_percentile",
            col("own.patients").alias("patient_count"),
            to_dollars(col("own.lowest")).alias("lowest_spend"),
            to_dollars(col("own.paid")).alias("total_payments"),
            try_divide("paid_so_far", lit(float(total_spend or 0))).alias(
                "cumulative_share"
            ),
        )
        .orderBy("spend_percentile")
    )


def _allocate_to_percentiles(ranked: DataFrame, n_patients: int) -> DataFrame:
    """Split each spend value's ``patients`` across percentiles, with rank offset ``costlier``."""
    first, last = (
        f"(100 * (costlier + {rank}) + {n_patients - 1}) DIV {n_patients}"
        for rank in (1, "patients")
    )
    return ranked.selectExpr(
        "*", f"explode(sequence({first}, {last})) AS percentile"
    ).selectExpr(
        "percentile",
        "spend",
        f"least(costlier + patients, percentile * {n_patients} DIV 100)"
        f" - greatest(costlier, (percentile - 1) * {n_patients} DIV 100) AS patients",
    )


def run_payer_gap_by_diagnosis(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the four payers' mean payments for each diagnosis."""
    return payer_gap_by_diagnosis(read_feeds(spark, data_dir))


def run_payment_variance_by_hospital(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare expected and actual payment totals per hospital and payer."""
    return payment_variance_by_hospital(read_source(spark, data_dir, "claims"))


def run_payment_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """List claims whose payment is a high outlier for their diagnosis and payer."""
    return find_payment_outliers(read_source(spark, data_dir, "claims"))


def run_patient_spend_concentration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the cumulative share of total payments by patient spend percentile."""
    return compute_patient_spend_concentration(read_source(spark, data_dir, "claims"))
