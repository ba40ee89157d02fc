"""Entity resolution for provider ids that belong to the same physical site."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import count, length, regexp_replace, when

from claimstar.functions.text import ascii_upper, trimmed
from claimstar.operators.components import connected_components
from claimstar.operators.frames import drop_nulls
from claimstar.operators.joins import skew_safe_join
from claimstar.sources.feeds import get_latest_feed_rows, read_source

PHONE_DIGITS = 10


def cluster_duplicate_hospitals(hospitals: DataFrame) -> DataFrame:
    """Cluster hospitals into connected components by shared phone number or address.

    Phones match on their ten digits. Addresses match together with their ZIP code, after trimming
    and uppercasing. Names are not matched. ``site_id`` is the cluster's smallest provider id.

    Each hospital is linked only to the smallest id that shares a contact with it, so a switchboard
    number shared by thousands of ids produces thousands of edges rather than millions.
    """
    latest_hospitals = get_latest_feed_rows(
        hospitals, "provider_id", "phone", "address", "zip_code"
    )
    digits = regexp_replace("phone", "[^0-9]", "")
    contact_keys = ["contact", "zip_code"]
    contacts = drop_nulls(
        latest_hospitals.withColumns(
            {
                "phone": when(length(digits) == PHONE_DIGITS, digits),
                "address": ascii_upper(trimmed("address")),
                "zip_code": ascii_upper(trimmed("zip_code")),
            }
        ).selectExpr(
            "provider_id",
            "stack(2, phone, '', address, zip_code) AS (contact, zip_code)",
        ),
        *contact_keys,
    )
    shared_contacts = (
        contacts.groupBy(*contact_keys)
        .agg(F.min("provider_id").alias("first_holder"), count("*").alias("holders"))
        .filter("holders > 1")
    )
    edges = skew_safe_join(
        contacts, shared_contacts, contact_keys, "inner", spread_by="provider_id"
    )
    sites = connected_components(
        drop_nulls(hospitals, "provider_id")
        .selectExpr("provider_id AS node")
        .distinct(),
        edges.selectExpr("provider_id AS a", "first_holder AS b"),
    )
    return sites.toDF("provider_id", "site_id", "cluster_size")


def run_hospital_duplicate_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find provider ids that belong to one site, by shared phone numbers and addresses."""
    return cluster_duplicate_hospitals(read_source(spark, data_dir, "hospitals"))
