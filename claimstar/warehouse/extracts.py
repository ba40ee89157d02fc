"""Denormalized extracts of the star schema that consumers can query without joins."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from claimstar.operators.joins import skew_safe_join
from claimstar.operators.numbering import surrogate_key
from claimstar.runtime.scratch import new_scratch_path
from claimstar.schemas import DATE, DOUBLE, LONG, STRING, Table, columns
from claimstar.sources.exports import export, read_csv_export
from claimstar.sources.feeds import Feeds, read_feeds
from claimstar.warehouse.loads import truncate_and_load
from claimstar.warehouse.star import FeedStar, Star
from claimstar.warehouse.store import Warehouse

CLAIMS_WIDE = Table(
    "claims_wide",
    columns(
        claim_key=LONG,
        claim_id=STRING,
        hospital_name=STRING,
        hospital_state=STRING,
        patient_id=STRING,
        patient_state=STRING,
        age_group=STRING,
        insurance_type=STRING,
        diagnosis_name=STRING,
        category=STRING,
        admit_date=DATE,
        admit_week=LONG,
        discharge_date=DATE,
        discharge_day=STRING,
        length_of_stay=LONG,
        covered_charges=DOUBLE,
        avg_payment=DOUBLE,
        payer_type=STRING,
        readmission_flag=LONG,
    ),
)


def denormalize_claims(star: Star) -> DataFrame:
    """Join the fact table to its dimensions, dropping claims unmatched on any of the five keys."""
    # Join patients first: this join shuffles, so run it while the rows are still narrow.
    df = star.join(
        star.fact,
        "patient_key",
        "patient_id",
        "age_group",
        "insurance_type",
        patient_state="state",
    )
    df = star.join(df, "hospital_key", "hospital_name", hospital_state="state")
    df = star.join(df, "diagnosis_key", "diagnosis_name", "category")
    df = star.join(df, "admit_date_key", admit_date="full_date", admit_week="week")
    df = star.join(
        df, "discharge_date_key", discharge_date="full_date", discharge_day="day_name"
    )
    return CLAIMS_WIDE.conform(df)


def build_hospital_claim_extract(feeds: Feeds) -> DataFrame:
    """Return every claim row with its hospital's name and address, or nulls if none matches."""
    claim_columns = ["feed_pos", "claim_id", "admit_date", "avg_payment", "payer_type"]
    hospital_columns = ["hospital_name", "address", "zip_code"]
    joined_df = skew_safe_join(
        feeds.claims, feeds.current("hospitals", *hospital_columns), ["provider_id"]
    )
    return joined_df.select(*claim_columns, *hospital_columns)


def run_claims_wide_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store claims with their hospital, patient, diagnosis and dates as one denormalized table."""
    feeds = read_feeds(spark, data_dir)
    keyed_feeds = feeds.replacing(claims=surrogate_key(feeds.claims, "claim_key"))
    warehouse = Warehouse.scratch(spark)
    truncate_and_load(warehouse, CLAIMS_WIDE, denormalize_claims(FeedStar(keyed_feeds)))
    return warehouse.read(CLAIMS_WIDE)


def run_csv_export(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export claims as CSV, overwrite the output with a second export, and read it back."""
    extract_df = build_hospital_claim_extract(read_feeds(spark, data_dir))
    export_dir = new_scratch_path(spark, "export")
    export(extract_df, export_dir)
    export(extract_df, export_dir)
    return read_csv_export(spark, export_dir, extract_df.schema)
