"""Apply the claim business rules to entire feeds and compare the results with the source values.

Loads pass source values through unchanged, so use these jobs to find values that deviate from the
rules.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, datediff

from claimstar.functions import rules
from claimstar.functions.money import to_cents, to_dollars
from claimstar.operators.joins import lookup_surrogate_key, skew_safe_join
from claimstar.operators.numbering import surrogate_key
from claimstar.operators.skew import SkewProfile
from claimstar.runtime.scratch import materialize
from claimstar.sources.feeds import Feeds, read_feeds, read_source


def price_claims(
    claims: DataFrame, rates: Mapping[str, float] = rules.PAYER_RATES
) -> DataFrame:
    """Price each claim at its payer's rate and compute the payment gap (actual minus expected)."""
    expected = rules.expected_cents("covered_charges", col("payer_type"), rates)
    return claims.withColumn("expected", expected).select(
        "feed_pos",
        "claim_id",
        "payer_type",
        to_dollars(col("expected")).alias("expected_payment"),
        to_dollars(to_cents("avg_payment") - col("expected")).alias("payment_gap"),
    )


def classify_payments(
    claims: DataFrame, benchmark: float = rules.NATIONAL_BENCHMARK
) -> DataFrame:
    """Classify each payment against the benchmark and flag whether the source label matches."""
    label = rules.benchmark_class(col("avg_payment"), benchmark)
    return claims.select(
        "feed_pos",
        "claim_id",
        "avg_payment",
        label.alias("benchmark_class"),
        (label == col("compared_to_national")).alias("label_agrees"),
    )


def derive_discharge_dates(claims: DataFrame) -> DataFrame:
    """Derive discharge dates from admit date and stay length to fill nulls and find mismatches."""
    derived_date = rules.discharge_date(col("admit_date"), col("length_of_stay"))
    return claims.withColumn("derived_date", derived_date).select(
        "feed_pos",
        "claim_id",
        "derived_date",
        coalesce("discharge_date", "derived_date").alias("filled_date"),
        datediff("discharge_date", "derived_date").cast("long").alias("days_off"),
    )


def clamp_ages(patients: DataFrame) -> DataFrame:
    """Clamp each age to the adult range and flag the rows that changed."""
    clamped_age = rules.clamp_age(col("age"))
    return patients.select(
        "feed_pos",
        "patient_id",
        "age",
        clamped_age.alias("clamped_age"),
        (~clamped_age.eqNullSafe(col("age"))).alias("was_clamped"),
    )


def issue_identifiers(feeds: Feeds) -> DataFrame:
    """Generate labels from surrogate keys for extracts that should not expose source IDs."""
    patients = surrogate_key(feeds["patients"], "patient_key").select(
        "patient_key", "patient_id"
    )
    label = rules.formatted(
        rules.HOSPITAL_NAME_FORMAT, col("hospital_type"), col("city")
    )
    hospitals = feeds.current("hospitals", "hospital_type", "city").select(
        "provider_id", label.alias("hospital_label")
    )
    skew_profile = SkewProfile(feeds.claims, ["patient_id", "provider_id"])
    claims = lookup_surrogate_key(
        surrogate_key(feeds.claims, "claim_key"),
        materialize(patients, "patient-keys"),
        "patient_id",
        "patient_key",
        census=skew_profile,
    )
    return skew_safe_join(
        claims, hospitals, ["provider_id"], census=skew_profile
    ).select(
        "feed_pos",
        rules.format_identifier(col("claim_key"), *rules.CLAIM_ID_FORMAT).alias(
            "claim_label"
        ),
        rules.format_identifier(col("patient_key"), *rules.PATIENT_ID_FORMAT).alias(
            "patient_label"
        ),
        "hospital_label",
    )


def run_expected_payment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Price every claim at its payer's standard rate and compare with the actual payment."""
    return price_claims(read_source(spark, data_dir, "claims"))


def run_benchmark_class(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify every payment against the national benchmark."""
    return classify_payments(read_source(spark, data_dir, "claims"))


def run_discharge_date(spark: SparkSession, data_dir: str) -> DataFrame:
    """Derive each claim's discharge date from its admission date and length of stay."""
    return derive_discharge_dates(read_source(spark, data_dir, "claims"))


def run_clamp_age(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clamp patient ages to the range 18 through 95 and flag the rows that changed."""
    return clamp_ages(read_source(spark, data_dir, "patients"))


def run_format_identifiers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Generate standard claim and patient identifiers and a hospital label for every claim."""
    return issue_identifiers(read_feeds(spark, data_dir))
