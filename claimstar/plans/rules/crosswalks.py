"""Apply individual modeling steps to raw feeds to trace star schema values to their source rows."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from claimstar.functions.dates import calendar_attributes, date_key
from claimstar.functions.rules import age_band
from claimstar.operators.joins import lookup_surrogate_key
from claimstar.operators.numbering import surrogate_key
from claimstar.runtime.scratch import materialize
from claimstar.sources.feeds import read_feeds, read_source
from claimstar.warehouse.star import FeedStar


def run_surrogate_key(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map each row of the claim feed to the surrogate key that a full refresh assigns."""
    claims = read_source(spark, data_dir, "claims")
    return surrogate_key(claims.select("feed_pos", "claim_id"), "claim_key")


def run_key_lookup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map each claim's provider ID to its hospital key, or null if no hospital matches."""
    feeds = read_feeds(spark, data_dir)
    key_map = surrogate_key(
        feeds["hospitals"].select("feed_pos", "provider_id"), "hospital_key"
    )
    claims = lookup_surrogate_key(
        feeds.claims, materialize(key_map, "keys"), "provider_id", "hospital_key"
    )
    return claims.select("feed_pos", "claim_id", "provider_id", "hospital_key")


def run_star_join(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the claims included in the hospital reports, joined to the hospital dimension."""
    star = FeedStar(read_feeds(spark, data_dir))
    return star.join(
        star.fact, "hospital_key", "hospital_name", "city", "state"
    ).selectExpr(
        "claim_key AS feed_pos",
        "claim_id",
        "hospital_name",
        "city",
        "state",
        "avg_payment",
    )


def run_age_band(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign an age band to each row of the patient feed."""
    patients = read_source(spark, data_dir, "patients")
    age_group = age_band(col("age")).alias("age_group")
    return patients.select("feed_pos", "patient_id", "age", age_group)


def run_date_key(spark: SparkSession, data_dir: str) -> DataFrame:
    """Derive the admission and discharge date keys for each claim."""
    return read_source(spark, data_dir, "claims").select(
        "feed_pos",
        "claim_id",
        date_key("admit_date").alias("admit_date_key"),
        date_key("discharge_date").alias("discharge_date_key"),
    )


def run_calendar_attributes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Derive the reporting year, quarter, month, week and weekday of each admission."""
    claims = read_source(spark, data_dir, "claims").select(
        "feed_pos", "claim_id", "admit_date"
    )
    return claims.withColumns(calendar_attributes("admit_date"))
