"""Hospital scorecards comparing observed outcomes with those expected for the case mix."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, expr, weekday

from claimstar.functions.dates import weekday_attributes
from claimstar.functions.money import to_cents, rounded_mean
from claimstar.functions.rules import age_band
from claimstar.operators.frames import drop_nulls
from claimstar.operators.joins import skew_safe_join
from claimstar.runtime.scratch import materialize
from claimstar.sources.feeds import Feeds, read_feeds


def case_mix_scorecard(feeds: Feeds) -> DataFrame:
    """Compute observed-to-expected payment, length of stay and readmission ratios per hospital.

    A claim's expected value is the mean of all claims with the same diagnosis and age band, so the
    ratios are adjusted for both. Claims with no matching patient are excluded.
    """
    outcomes = {
        "payment": to_cents("avg_payment"),
        "stay": col("length_of_stay"),
        "readmission": col("readmission_flag"),
    }
    case_mix_keys = ["diagnosis_code", "age_group"]
    claims = drop_nulls(feeds.claims, "provider_id", "diagnosis_code", "patient_id")
    provider_totals = materialize(
        skew_safe_join(
            claims, feeds.current("patients", "age"), ["patient_id"], "inner"
        )
        .withColumn("age_group", age_band(col("age")))
        .groupBy("provider_id", *case_mix_keys)
        .agg(
            count("*").alias("claims"),
            *(
                F.sum(value).cast("double").alias(f"{name}_sum")
                for name, value in outcomes.items()
            ),
            *(count(value).alias(f"{name}_count") for name, value in outcomes.items()),
        ),
        "case-mix",
    )
    means = (
        expr(f"try_divide(sum({o}_sum), sum({o}_count)) AS {o}_mean") for o in outcomes
    )
    benchmarks = materialize(
        provider_totals.groupBy(*case_mix_keys).agg(*means), "norms"
    )

    def observed_over_expected(name: str) -> Column:
        return expr(f"try_divide(sum({name}_sum), sum({name}_count * {name}_mean))")

    return (
        skew_safe_join(
            provider_totals, benchmarks, case_mix_keys, "inner", spread_by="provider_id"
        )
        .groupBy("provider_id")
        .agg(
            F.sum("claims").alias("total_claims"),
            *(observed_over_expected(name).alias(f"{name}_ratio") for name in outcomes),
        )
    )


def stay_against_typical(feeds: Feeds) -> DataFrame:
    """Compare actual and typical length of stay per hospital and diagnosis category.

    A long stay is more than twice the typical length for its diagnosis. Claims without a valid
    actual or typical length of stay are excluded.
    """
    typical_los = feeds.current("diagnoses", "category", "avg_los_days").filter(
        "avg_los_days > 0"
    )
    claims = feeds.claims.filter("provider_id IS NOT NULL AND length_of_stay >= 0")
    return (
        skew_safe_join(claims, typical_los, ["diagnosis_code"], "inner")
        .groupBy("provider_id", "category")
        .agg(
            count("*").alias("total_claims"),
            F.sum("length_of_stay").alias("actual_days"),
            F.sum("avg_los_days").alias("typical_days"),
            expr("sum(length_of_stay) / sum(avg_los_days)").alias("stay_ratio"),
            expr("count_if(length_of_stay > 2 * avg_los_days)").alias("long_stays"),
        )
    )


def readmission_by_discharge_day(feeds: Feeds) -> DataFrame:
    """Compute the flagged readmission rate per hospital type and weekday of discharge."""
    rate = rounded_mean(F.sum("flagged") * 100, F.sum("flags"), places=1)
    weekday_cols = weekday_attributes(col("weekday"))
    return (
        drop_nulls(feeds.claims, "discharge_date")
        .groupBy("provider_id", weekday("discharge_date").alias("weekday"))
        .agg(
            count("*").alias("claims"),
            F.sum("readmission_flag").alias("flagged"),
            count("readmission_flag").alias("flags"),
        )
        .join(feeds.current("hospitals", "hospital_type"), "provider_id")
        .groupBy("hospital_type", "weekday")
        .agg(F.sum("claims").alias("total_claims"), rate.alias("readmission_rate_pct"))
        .withColumns(weekday_cols)
        .select("hospital_type", *weekday_cols, "total_claims", "readmission_rate_pct")
    )


def run_case_mix_scorecard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare hospitals on case-mix-adjusted payments, length of stay and readmissions."""
    return case_mix_scorecard(read_feeds(spark, data_dir))


def run_stay_against_typical(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each hospital's length of stay with the typical length for each diagnosis."""
    return stay_against_typical(read_feeds(spark, data_dir))


def run_readmission_by_discharge_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare readmission rates by weekday of discharge and hospital type."""
    return readmission_by_discharge_day(read_feeds(spark, data_dir))
