"""Append late-arriving claim batches to a loaded star schema without modifying existing rows."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from claimstar.schemas import DIM_DATE, FACT_CLAIMS, FOREIGN_KEYS, REMOVED_CLAIMS
from claimstar.sources.feeds import read_feeds
from claimstar.warehouse.refresh import refresh
from claimstar.warehouse.star import Star, build_calendar, build_fact
from claimstar.warehouse.store import Load, Warehouse, segment_load_no

FIRST_LOAD_CUTOFF = date(2024, 7, 1)


def get_max_claim_key(load: Load) -> int:
    """Return the highest claim key assigned so far, using row counts to avoid a scan."""
    return load.row_count(FACT_CLAIMS) + load.row_count(REMOVED_CLAIMS)


def find_missing_dates(load: Load, claims: DataFrame) -> DataFrame:
    """Return the date dimension rows that these claims need and that are not yet stored."""
    return build_calendar(claims).join(load.read(DIM_DATE), "date_key", "left_anti")


def stage_claim_batch(load: Load, claims: DataFrame) -> int:
    """Append claims to the fact table with the next keys, and new dates to the date dimension."""
    fact = build_fact(claims, Star(load.read), after=get_max_claim_key(load))
    _, row_count = load.append_all(
        {DIM_DATE: find_missing_dates(load, claims), FACT_CLAIMS: fact}
    )
    return row_count


def append_claims(warehouse: Warehouse, claims: DataFrame, batch: str) -> int:
    """Append the claim batch named ``batch`` and return its row count, or 0 if already loaded."""
    label = f"claims batch {batch}"
    if warehouse.has_loaded(label):
        return 0
    with warehouse.load(label) as load:
        return stage_claim_batch(load, claims)


def run_append_late_claims(
    spark: SparkSession, data_dir: str, cutoff: date = FIRST_LOAD_CUTOFF
) -> DataFrame:
    """Load the claims submitted before a cutoff, then append the later ones as a second load."""
    warehouse = Warehouse.scratch(spark)
    feeds = read_feeds(spark, data_dir)
    before_cutoff = col("submitted_at").cast("date") < lit(cutoff.isoformat()).cast(
        "date"
    )
    refresh(warehouse, feeds.replacing(claims=feeds.claims.filter(before_cutoff)))
    append_claims(
        warehouse, feeds.claims.filter(~before_cutoff), batch=f"from {cutoff}"
    )
    fact = warehouse.snapshot().stored(FACT_CLAIMS)
    return fact.select(
        "claim_key",
        segment_load_no().alias("load_no"),
        "claim_id",
        *FOREIGN_KEYS,
        "avg_payment",
    )
