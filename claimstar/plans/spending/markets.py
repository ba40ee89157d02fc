"""Spending by geography: subtotals, top hospitals per state and interstate patient flows."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    concat_ws,
    desc,
    grouping,
    struct,
    try_divide,
    when,
    year,
)

from claimstar.functions.money import as_amount, money_sum
from claimstar.operators.frames import drop_nulls
from claimstar.operators.joins import skew_safe_join
from claimstar.operators.ranking import top_n_per_group
from claimstar.runtime.scratch import materialize
from claimstar.sources.feeds import Feeds, read_feeds


def spending_cube(feeds: Feeds) -> DataFrame:
    """Build a cube of claim counts and payments by hospital state, category, payer and year.

    ``grouped_by`` identifies each row's grouping set, distinguishing subtotals from null values.
    Unmatched hospitals and diagnoses are grouped under null, so every grouping set covers all
    claims. Claims are pre-aggregated to the finest grain before expanding to the 16 grouping sets.
    """
    cube_cols = ["state", "category", "payer_type", "year"]
    with_state = skew_safe_join(
        feeds.claims, feeds.current("hospitals", "state"), ["provider_id"]
    )
    base_totals = (
        with_state.groupBy(
            "state",
            "diagnosis_code",
            "payer_type",
            year("admit_date").cast("long").alias("year"),
        )
        .agg(F.count("*").alias("claims"), money_sum("avg_payment").alias("paid"))
        .join(feeds.current("diagnoses", "category"), "diagnosis_code", "left")
    )
    grouping_set = concat_ws(
        ",", *(when(grouping(name) == 0, name) for name in cube_cols)
    )
    return (
        base_totals.cube(*cube_cols)
        .agg(
            grouping_set.alias("subset"),
            F.sum("claims").alias("total_claims"),
            as_amount(F.sum("paid")).alias("total_payments"),
        )
        .selectExpr(
            "IF(subset = '', 'total', subset) AS grouped_by",
            *cube_cols,
            "total_claims",
            "total_payments",
        )
    )


def top_hospitals_per_state(feeds: Feeds, count: int = 3) -> DataFrame:
    """Return the top hospitals by total payments per state and admission year, with market share.

    Claims with no admission date or matching hospital are excluded. Ties are broken by ascending
    provider ID.
    """
    market_cols = ["state", "year"]
    hospital_years = materialize(
        drop_nulls(feeds.claims, "admit_date")
        .groupBy("provider_id", year("admit_date").cast("long").alias("year"))
        .agg(
            F.count("*").alias("total_claims"),
            money_sum("nvl(avg_payment, 0)").alias("paid"),
        )
        .join(feeds.current("hospitals", "state", "hospital_name"), "provider_id"),
        "hospital-years",
    ).withColumn("market", struct(*market_cols))
    top_hospitals = top_n_per_group(
        hospital_years,
        market_cols,
        [desc("paid"), "provider_id"],
        count,
        "market_rank",
        "provider_id",
    )
    market_totals = hospital_years.groupBy("market").agg(
        as_amount(F.sum("paid")).alias("market_paid")
    )
    return top_hospitals.join(market_totals, "market").select(
        *market_cols,
        "market_rank",
        "provider_id",
        "hospital_name",
        "total_claims",
        as_amount(col("paid")).alias("total_payments"),
        try_divide(as_amount(col("paid")), "market_paid").alias("market_share"),
    )


def patient_state_flows(feeds: Feeds) -> DataFrame:
    """Aggregate claims, patients and payments by patient state and hospital state.

    Only claims with a matching patient and hospital are included. Pre-aggregating to one row per
    patient and hospital state gives exact patient counts and avoids hot keys in the patient join.
    """
    hospitals = feeds.current("hospitals", "state").withColumnRenamed(
        "state", "hospital_state"
    )
    patients = feeds.current("patients", "state").withColumnRenamed(
        "state", "patient_state"
    )
    patient_state_total = F.sum("total_claims").over(
        Window.partitionBy("patient_state")
    )
    return (
        skew_safe_join(feeds.claims, hospitals, ["provider_id"], "inner")
        .groupBy("patient_id", "hospital_state")
        .agg(F.count("*").alias("claims"), money_sum("avg_payment").alias("paid"))
        .join(patients, "patient_id")
        .groupBy("patient_state", "hospital_state")
        .agg(
            F.sum("claims").alias("total_claims"),
            F.count("*").alias("patient_count"),
            as_amount(F.sum("paid")).alias("total_payments"),
        )
        .withColumn("claim_share", col("total_claims") / patient_state_total)
    )


def run_spending_cube(spark: SparkSession, data_dir: str) -> DataFrame:
    """Precompute claims and payments by state, category, payer and year, with all subtotals."""
    return spending_cube(read_feeds(spark, data_dir))


def run_top_hospitals_per_state(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the top three hospitals by total payments for each state and year."""
    return top_hospitals_per_state(read_feeds(spark, data_dir))


def run_patient_state_flows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report patient flows and payments by state of residence and state of treatment."""
    return patient_state_flows(read_feeds(spark, data_dir))
