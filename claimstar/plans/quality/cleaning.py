"""Standardise and deduplicate claims, and detect stays billed under multiple claim ids."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, expr, lit

from claimstar.functions.money import to_cents, to_dollars
from claimstar.functions.rules import BENCHMARK_LABELS, PAYERS
from claimstar.functions.text import ascii_upper, normalize_label, trimmed
from claimstar.operators.frames import drop_nulls
from claimstar.operators.latest import earliest, latest
from claimstar.schemas import CLAIM_SCHEMA, LONG, Table, columns
from claimstar.sources.feeds import current_claims, deduplicate_claims, read_source
from claimstar.warehouse.store import Warehouse

CLEAN_CLAIMS = Table(
    "clean_claims", columns(CLAIM_SCHEMA, versions=LONG), required=("claim_id",)
)
UNIDENTIFIED_CLAIMS = Table(
    "unidentified_claims", columns(columns(feed_pos=LONG), CLAIM_SCHEMA)
)


def standardise_claims(claims: DataFrame) -> DataFrame:
    """Trim the text columns, uppercase ids, and normalise known payers and labels."""
    id_exprs = {
        name: ascii_upper(trimmed(name))
        for name in ("claim_id", "patient_id", "diagnosis_code")
    }
    label_exprs = {
        name: normalize_label(trimmed(name), known_labels)
        for name, known_labels in (
            ("payer_type", PAYERS),
            ("compared_to_national", BENCHMARK_LABELS),
        )
    }
    return claims.withColumns(id_exprs | label_exprs)


def clean_claims(claims: DataFrame) -> DataFrame:
    """Return the latest standardised row per claim id, with the number of ``versions`` received."""
    version_count = count("*").alias("versions")
    return deduplicate_claims(
        latest,
        standardise_claims(claims),
        ["feed_pos"],
        CLAIM_SCHEMA.names[1:],
        version_count,
    )


def store_clean_claims(warehouse: Warehouse, claims: DataFrame) -> dict[str, int]:
    """Overwrite the clean claims, quarantine rows with no claim id, and return both row counts."""
    unidentified = claims.filter(trimmed("claim_id").isNull())
    with warehouse.load() as load:
        load.replace_all(
            {CLEAN_CLAIMS: clean_claims(claims), UNIDENTIFIED_CLAIMS: unidentified}
        )
    return load.loaded_rows


def duplicate_billing(claims: DataFrame) -> DataFrame:
    """Find stays billed under multiple claim ids, with the amount paid beyond the first claim.

    A stay is keyed by patient, hospital, admission date and diagnosis. A resubmitted or corrected
    claim counts once.
    """
    stay_keys = ["patient_id", "provider_id", "admit_date", "diagnosis_code"]
    latest_claims = drop_nulls(
        current_claims(claims, *stay_keys, "feed_pos", "avg_payment"), *stay_keys
    )
    stays = earliest(
        latest_claims.withColumn("paid", coalesce(to_cents("avg_payment"), lit(0))),
        stay_keys,
        ["feed_pos"],
        ["claim_id", "paid"],
        count("*").alias("claim_count"),
        F.sum("paid").alias("all_paid"),
    )
    return stays.filter("claim_count > 1").select(
        *stay_keys,
        "claim_count",
        col("claim_id").alias("first_claim_id"),
        to_dollars(expr("all_paid - paid")).alias("extra_payments"),
    )


def run_clean_claims(spark: SparkSession, data_dir: str) -> DataFrame:
    """Standardise ids and labels, and store only the latest version of each claim."""
    warehouse = Warehouse.scratch(spark)
    store_clean_claims(warehouse, read_source(spark, data_dir, "claims"))
    return warehouse.read(CLEAN_CLAIMS)


def run_duplicate_billing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find stays billed under more than one claim id."""
    return duplicate_billing(read_source(spark, data_dir, "claims"))
