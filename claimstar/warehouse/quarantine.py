"""Refresh the star schema with valid rows only, and quarantine invalid rows with a reason."""

from __future__ import annotations

from collections.abc import Mapping
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import coalesce, isnull, lit, when

from claimstar.runtime.scratch import materialize, scratch_scope
from claimstar.schemas import (
    DIM_DATE,
    FACT_CLAIMS,
    FEED_DIMENSIONS,
    FEED_BY_TABLE,
    SOURCE_SCHEMAS,
    STRING,
    Table,
    columns,
)
from claimstar.sources.feeds import Feeds, read_feeds
from claimstar.warehouse.star import (
    Star,
    build_calendar,
    build_dimension,
    build_fact,
    resolve_provisional_keys,
)
from claimstar.warehouse.store import Load, Warehouse

QUARANTINE_TABLES = {
    feed: Table(f"quarantined_{feed}", columns(SOURCE_SCHEMAS[feed], reason=STRING))
    for feed in FEED_BY_TABLE.values()
}

# Quarantine reasons for claims, keyed by the column that is null. The first match takes precedence.
_CLAIM_QUARANTINE_REASONS = {
    "claim_id": "no_claim_id",
    "admit_date": "no_admit_date",
    "discharge_date": "no_discharge_date",
    "hospital_key": "no_hospital",
    "patient_key": "no_patient",
    "diagnosis_key": "no_diagnosis",
}


class FeedCounts(NamedTuple):
    loaded: int
    quarantined: int


def _first_quarantine_reason(reasons: Mapping[str, str]) -> Column:
    return coalesce(
        *(when(isnull(column), reason) for column, reason in reasons.items())
    )


def _split_valid_invalid(df: DataFrame) -> tuple[DataFrame, DataFrame]:
    return df.filter("reason IS NULL"), df.filter("reason IS NOT NULL")


def _stage_dimensions(load: Load, feeds: Feeds) -> None:
    dfs_by_table = {}
    for table in FEED_DIMENSIONS:
        feed = FEED_BY_TABLE[table]
        reason = _first_quarantine_reason(
            {name: f"no_{name}" for name in table.required if name != table.key}
        )
        valid_df, invalid_df = _split_valid_invalid(
            feeds[feed].withColumn("reason", reason)
        )
        dfs_by_table |= {
            table: build_dimension(table, valid_df),
            QUARANTINE_TABLES[feed]: invalid_df,
        }
    load.replace_all(dfs_by_table)


def _stage_claims(load: Load, claims: DataFrame) -> None:
    if "submitted_at" not in claims.columns:
        claims = claims.withColumn("submitted_at", lit(None).cast("timestamp_ntz"))
    dimensions = Star(load.read)
    reason = _first_quarantine_reason(_CLAIM_QUARANTINE_REASONS).alias("reason")
    validated_df = resolve_provisional_keys(claims, dimensions).select(
        *SOURCE_SCHEMAS["claims"].names, reason
    )
    valid_df, invalid_df = _split_valid_invalid(materialize(validated_df, "claims"))
    load.replace_all(
        {
            QUARANTINE_TABLES["claims"]: invalid_df,
            DIM_DATE: build_calendar(valid_df),
            FACT_CLAIMS: build_fact(valid_df, dimensions),
        }
    )


def refresh_with_quarantine(
    warehouse: Warehouse, feeds: Feeds
) -> dict[str, FeedCounts]:
    """Overwrite the star with rows that have no null required columns and match every dimension.

    Each feed's invalid rows overwrite its ``quarantined_<feed>`` table in the same load, so reruns
    are idempotent. A claim is also quarantined if all its matches in a dimension were quarantined.
    """
    with scratch_scope(), warehouse.load() as load:
        _stage_dimensions(load, feeds)
        _stage_claims(load, feeds.claims)

    row_counts = load.loaded_rows
    return {
        feed: FeedCounts(
            row_counts[table.name], row_counts[QUARANTINE_TABLES[feed].name]
        )
        for table, feed in FEED_BY_TABLE.items()
    }


def get_claim_dispositions(warehouse: Warehouse) -> DataFrame:
    """Return the outcome of each claims feed row: its fact table keys or its quarantine reason."""
    snapshot = warehouse.snapshot()
    loaded_df = snapshot.stored(FACT_CLAIMS).select(
        "feed_pos", "claim_key", *(table.key for table in FEED_DIMENSIONS)
    )
    quarantined_df = snapshot.read(QUARANTINE_TABLES["claims"]).select(
        "feed_pos", "reason"
    )
    return quarantined_df.unionByName(loaded_df, allowMissingColumns=True)


def run_refresh_with_quarantine(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load valid rows into the star, quarantine invalid rows, and return each claim's outcome."""
    warehouse = Warehouse.scratch(spark)
    refresh_with_quarantine(warehouse, read_feeds(spark, data_dir))
    return get_claim_dispositions(warehouse)
