"""Follow-up reports for feed owners: recoverable orphans, conflicting records and corrections."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import concat_ws, count, count_if, expr, struct, when

from claimstar.functions.money import to_cents, to_dollars
from claimstar.functions.text import ascii_upper, trimmed
from claimstar.operators.frames import drop_nulls, union_all
from claimstar.operators.latest import latest
from claimstar.plans.quality.feed_checks import find_orphan_references
from claimstar.schemas import (
    CLAIM_SCHEMA,
    FEED_DIMENSIONS,
    FEED_BY_TABLE,
    FEED_SCHEMAS,
    NATURAL_KEY_BY_FEED,
)
from claimstar.sources.feeds import (
    UPDATE_ORDER,
    Feeds,
    current_claims,
    read_feeds,
    read_source,
)


def recoverable_orphans(feeds: Feeds) -> DataFrame:
    """Find orphan patient and diagnosis ids that match exactly one known id once normalised.

    Ids are trimmed and uppercased for matching. Correcting them to ``suggested_id`` would restore
    their claims to the reports.
    """

    def find_recoverable(feed: str) -> DataFrame:
        natural_key = NATURAL_KEY_BY_FEED[feed]
        unambiguous_ids = (
            feeds[feed]
            .groupBy(ascii_upper(trimmed(natural_key)).alias("standard"))
            .agg(
                F.min(natural_key).alias("suggested_id"),
                F.max(natural_key).alias("rival"),
            )
            .filter("suggested_id = rival")
        )
        orphans = find_orphan_references(feeds, feed).withColumn(
            "standard", ascii_upper(trimmed("missing_id"))
        )
        return orphans.join(unambiguous_ids, "standard")

    return union_all(map(find_recoverable, ("patients", "diagnoses"))).select(
        "dimension", "missing_id", "suggested_id", "total_claims", "total_payments"
    )


def listing_conflicts(feeds: Feeds) -> DataFrame:
    """Find ids with conflicting records in a dimension feed, and count the claims that use each.

    A load silently keeps the latest record per id, so these conflicts are worth reviewing.
    """

    def flag_conflict(name: str) -> Column:
        is_partly_null = count(name).between(1, count("*") - 1)
        return when((F.min(name) != F.max(name)) | is_partly_null, name)

    def find_conflicts(feed: str) -> DataFrame:
        natural_key, *value_cols = FEED_SCHEMAS[feed].names
        return (
            drop_nulls(feeds[feed], natural_key)
            .groupBy(natural_key)
            .agg(
                count("*").alias("listings"),
                concat_ws(",", *map(flag_conflict, value_cols)).alias(
                    "conflicting_columns"
                ),
            )
            .filter("conflicting_columns != ''")
            .join(feeds.claims.groupBy(natural_key).count(), natural_key, "left")
            .selectExpr(
                f"'{feed}' AS dimension",
                f"STRING({natural_key}) AS listed_id",
                "listings",
                "conflicting_columns",
                "coalesce(count, 0) AS total_claims",
            )
        )

    return union_all(find_conflicts(FEED_BY_TABLE[table]) for table in FEED_DIMENSIONS)


def correction_profile(claims: DataFrame, updates: DataFrame) -> DataFrame:
    """Count corrections and their net payment change for each corrected claim column.

    Each claim's latest submission is compared with its latest update, unless that update voids it.
    A claim counts under every column that differs.
    """
    value_cols = CLAIM_SCHEMA.names[1:]
    latest_updates = latest(
        drop_nulls(updates, "claim_id"),
        ["claim_id"],
        UPDATE_ORDER,
        [*value_cols, "update_kind"],
    )
    submitted = current_claims(claims, *value_cols).select(
        "claim_id", struct(*value_cols).alias("sent")
    )
    corrected = latest_updates.filter("NOT update_kind <=> 'void'").join(
        submitted, "claim_id"
    )
    comparisons = ", ".join(
        f"'{name}', sent.{name} <=> {name}, sent.{name} IS NULL, {name} IS NULL"
        for name in value_cols
    )
    payment_delta = to_cents("nvl(avg_payment, 0)") - to_cents(
        "nvl(sent.avg_payment, 0)"
    )
    return (
        corrected.select(
            expr(
                f"stack({len(value_cols)}, {comparisons}) AS (column_name, same, filled, blanked)"
            ),
            payment_delta.alias("paid_more"),
        )
        .filter("NOT same")
        .groupBy("column_name")
        .agg(
            count("*").alias("changed_claims"),
            count_if("filled").alias("filled_claims"),
            count_if("blanked").alias("blanked_claims"),
            to_dollars(F.sum("paid_more")).alias("payment_change"),
        )
    )


def run_recoverable_orphans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Suggest a known id for each orphan id that differs only in case or surrounding spaces."""
    return recoverable_orphans(read_feeds(spark, data_dir))


def run_listing_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the hospitals, patients and diagnoses that have conflicting duplicate records."""
    return listing_conflicts(read_feeds(spark, data_dir))


def run_correction_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report which claim columns are corrected, and the effect on payments."""
    sources = (
        read_source(spark, data_dir, name) for name in ("claims", "claim_updates")
    )
    return correction_profile(*sources)
