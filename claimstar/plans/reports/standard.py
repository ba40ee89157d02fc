"""The ten standard reports and three summaries, each computed from a star schema.

Three column names are easy to misread. The fact table's ``avg_payment`` is the payment for a single
claim, so it is additive. A claim's ``payer_type`` may differ from the patient's ``insurance_type``.
``state`` always refers to the hospital's state.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr

from claimstar.functions.dates import month_name
from claimstar.functions.money import mean_percentage, money_sum, rounded_mean
from claimstar.operators.frames import drop_nulls, union_all
from claimstar.plans.reports.measures import (
    ascending,
    aggregate_by_dimension,
    claim_count,
    descending_with_tiebreakers,
    mean_payment,
    mean_stay,
    readmission_rate,
    readmissions,
    total_payment,
)
from claimstar.schemas import FACT_CLAIMS, STAR_TABLES
from claimstar.sources.feeds import read_feeds
from claimstar.warehouse.star import FeedStar, Star, build_draft_star


def _mean_amount(amount_col: str) -> Column:
    return rounded_mean(money_sum(amount_col), F.count(amount_col), places=2)


def table_row_counts(star: Star) -> DataFrame:
    """Return the row count of each of the five star schema tables."""
    return union_all(
        star.table(table).selectExpr(f"'{table.name}' AS tbl", "count(*) AS rows")
        for table in STAR_TABLES
    )


def payments_by_state(star: Star) -> DataFrame:
    """Return claim count, mean and total payment per hospital state, highest total first."""
    return aggregate_by_dimension(
        star,
        "hospital_key",
        ["state"],
        total_claims=claim_count(),
        avg_payment=mean_payment(),
        total_payments=total_payment(),
    ).orderBy(descending_with_tiebreakers("total_payments", "state"))


def state_payment_ranking(star: Star) -> DataFrame:
    """Rank hospital states by mean payment, highest first."""
    by_state = payments_by_state(star).drop("total_payments")
    return by_state.orderBy(descending_with_tiebreakers("avg_payment", "state"))


def top_hospitals(star: Star, count: int = 10) -> DataFrame:
    """Return the top hospitals by total payments, merging any that share name, city and state."""
    group_cols = ["hospital_name", "city", "state"]
    totals = aggregate_by_dimension(
        star,
        "hospital_key",
        group_cols,
        total_claims=claim_count(),
        total_payments=total_payment(),
    )
    return totals.orderBy(
        descending_with_tiebreakers("total_payments", *group_cols)
    ).limit(count)


def efficient_hospitals(
    star: Star, claim_threshold: int = 100, count: int = 15
) -> DataFrame:
    """Return the hospitals with the lowest mean payment and over ``claim_threshold`` claims."""
    group_cols = ["hospital_name", "state", "bed_count"]
    hospital_stats = aggregate_by_dimension(
        star,
        "hospital_key",
        group_cols,
        total_claims=claim_count(),
        avg_payment=mean_payment(),
        avg_los=mean_stay(),
    )
    high_volume_hospitals = hospital_stats.filter(col("total_claims") > claim_threshold)
    return high_volume_hospitals.orderBy(ascending("avg_payment", *group_cols)).limit(
        count
    )


def benchmark_by_state(star: Star) -> DataFrame:
    """Count claims per hospital state and benchmark label, using the source's label as is."""
    counts = aggregate_by_dimension(
        star,
        "hospital_key",
        ["state"],
        ["compared_to_national"],
        claim_count=claim_count(),
    )
    return counts.orderBy(ascending("state", "compared_to_national"))


def payments_by_diagnosis(star: Star) -> DataFrame:
    """Return claim count, mean payment and mean length of stay per diagnosis category and name.

    Rows are sorted by mean payment, highest first.
    """
    group_cols = ["category", "diagnosis_name"]
    return aggregate_by_dimension(
        star,
        "diagnosis_key",
        group_cols,
        total_claims=claim_count(),
        avg_payment=mean_payment(),
        avg_los=mean_stay(),
    ).orderBy(descending_with_tiebreakers("avg_payment", *group_cols))


def readmission_by_diagnosis(star: Star) -> DataFrame:
    """Return the count and rate of flagged readmissions per diagnosis name, highest rate first."""
    return aggregate_by_dimension(
        star,
        "diagnosis_key",
        ["diagnosis_name"],
        total_claims=claim_count(),
        readmissions=readmissions(),
        readmission_rate_pct=readmission_rate(),
    ).orderBy(descending_with_tiebreakers("readmission_rate_pct", "diagnosis_name"))


def readmission_summary(star: Star) -> DataFrame:
    """Rank diagnoses by readmission rate, highest first."""
    return readmission_by_diagnosis(star).drop("readmissions")


def age_insurance_profile(star: Star) -> DataFrame:
    """Return claim count, mean payment and mean stay per patient age band and insurance type."""
    group_cols = ["age_group", "insurance_type"]
    return aggregate_by_dimension(
        star,
        "patient_key",
        group_cols,
        total_claims=claim_count(),
        avg_payment=mean_payment(),
        avg_los=mean_stay(),
    ).orderBy(ascending(*group_cols))


def payer_mix(star: Star) -> DataFrame:
    """Return claim count, mean payment, mean charge and mean payment-to-charge ratio per payer.

    The ratio is computed per claim and then averaged, so it excludes claims with a zero charge.
    """
    return (
        star.fact.groupBy("payer_type")
        .agg(
            F.count("*").alias("total_claims"),
            _mean_amount("avg_payment").alias("avg_payment"),
            _mean_amount("covered_charges").alias("avg_covered_charge"),
            mean_percentage("avg_payment", "covered_charges", 1).alias(
                "payment_ratio_pct"
            ),
        )
        .orderBy(descending_with_tiebreakers("avg_payment", "payer_type"))
    )


def payer_summary(star: Star) -> DataFrame:
    """Rank payers by mean payment, highest first."""
    return payer_mix(star).select("payer_type", "total_claims", "avg_payment")


def monthly_trend(star: Star) -> DataFrame:
    """Return claim count and mean payment per admission month, in chronological order.

    The date key encodes the year and month, so no join to the date dimension is needed.
    """
    return (
        drop_nulls(star.fact, "admit_date_key")
        .groupBy(
            expr("floor(admit_date_key / 10000)").alias("year"),
            expr("pmod(admit_date_key, 10000) DIV 100").alias("month"),
        )
        .agg(
            F.count("*").alias("total_claims"),
            _mean_amount("avg_payment").alias("avg_payment"),
        )
        .withColumn("month_name", month_name(col("month")))
        .select("year", "month", "month_name", "total_claims", "avg_payment")
        .orderBy("year", "month")
    )


def _read_star(spark: SparkSession, data_dir: str) -> Star:
    return FeedStar(read_feeds(spark, data_dir))


def run_table_row_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the rows in each of the five star schema tables."""
    feeds = read_feeds(spark, data_dir)
    # Surrogate key lookups do not change the row count, so skip them when counting the fact table.
    draft = build_draft_star(feeds)
    fact = FeedStar(feeds).fact
    return table_row_counts(
        Star(lambda table: fact if table is FACT_CLAIMS else draft.table(table))
    )


def run_payments_by_state(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report claims and payments per hospital state."""
    return payments_by_state(_read_star(spark, data_dir))


def run_state_payment_ranking(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank hospital states by mean payment."""
    return state_payment_ranking(_read_star(spark, data_dir))


def run_top_hospitals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the top ten hospitals by total payments."""
    return top_hospitals(_read_star(spark, data_dir))


def run_efficient_hospitals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the fifteen high-volume hospitals with the lowest mean payment."""
    return efficient_hospitals(_read_star(spark, data_dir))


def run_benchmark_by_state(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count claims per hospital state and benchmark label."""
    return benchmark_by_state(_read_star(spark, data_dir))


def run_payments_by_diagnosis(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report claim count, mean payment and mean length of stay per diagnosis."""
    return payments_by_diagnosis(_read_star(spark, data_dir))


def run_readmission_by_diagnosis(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report readmission count and rate per diagnosis."""
    return readmission_by_diagnosis(_read_star(spark, data_dir))


def run_readmission_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank diagnoses by readmission rate."""
    return readmission_summary(_read_star(spark, data_dir))


def run_age_insurance_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report claim count, mean payment and mean length of stay per age band and insurance type."""
    return age_insurance_profile(_read_star(spark, data_dir))


def run_payer_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report claim count, mean payment, mean charge and payment-to-charge ratio per payer."""
    return payer_mix(_read_star(spark, data_dir))


def run_payer_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank payers by mean payment."""
    return payer_summary(_read_star(spark, data_dir))


def run_monthly_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report claim count and mean payment per admission month."""
    return monthly_trend(_read_star(spark, data_dir))
