"""A summary table by admission month, updated incrementally for corrections and voids."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, expr, lit, trunc

from claimstar.functions.money import money_sum
from claimstar.maintenance.claim_book import ClaimStore
from claimstar.operators.frames import merge_totals
from claimstar.runtime.scratch import materialize, scratch_scope
from claimstar.schemas import DATE, LONG, MONEY, Table, columns
from claimstar.sources.feeds import read_source
from claimstar.warehouse.store import Warehouse

MONTHLY_TOTALS = Table(
    "monthly_totals", columns(admit_month=DATE, claims=LONG, payments=MONEY)
)
MONTHLY_CLAIMS = ClaimStore("monthly_totals_claims", ["admit_date", "avg_payment"])


def _month_partition() -> Column:
    return expr("coalesce(CAST(admit_month AS STRING), 'undated')")


def _aggregate_by_month(signed_claims: DataFrame) -> DataFrame:
    return signed_claims.groupBy(trunc("admit_date", "month").alias("admit_month")).agg(
        F.sum("sign").alias("claims"),
        money_sum("coalesce(sign * avg_payment, 0)").alias("payments"),
    )


def initialize_monthly_totals(warehouse: Warehouse, claims: DataFrame) -> None:
    """Store the monthly totals of each claim's latest submission, one segment per month.

    An existing summary is left unchanged, including any updates already applied to it.
    """
    if MONTHLY_CLAIMS.is_open(warehouse.snapshot()):
        return
    with warehouse.load() as load:
        MONTHLY_CLAIMS.open(load, claims)
        totals = _aggregate_by_month(
            load.read(MONTHLY_CLAIMS.claims).withColumn("sign", lit(1))
        )
        load.replace(MONTHLY_TOTALS, totals, _month_partition())


def restate_monthly_totals(warehouse: Warehouse, updates: DataFrame) -> DataFrame:
    """Apply updates to the stored summary, and return each month's totals before and after.

    Only months whose totals change are rewritten, and a month left without claims is removed.
    Updates that were already applied have no effect.
    """
    before = warehouse.read(MONTHLY_TOTALS)
    with scratch_scope(), warehouse.load() as load:
        signed_claims = MONTHLY_CLAIMS.merge(load, updates)
        deltas = materialize(
            _aggregate_by_month(signed_claims).filter("claims != 0 OR payments != 0"),
            "months",
        )
        changed_months = {
            part for (part,) in deltas.select(_month_partition()).collect()
        }
        stale = [
            entry
            for entry in load.history.live(MONTHLY_TOTALS)
            if entry.part in changed_months
        ]
        existing = load.stored(MONTHLY_TOTALS, stale).drop("segment")
        restated = merge_totals(existing, deltas, ["admit_month"]).filter("claims > 0")
        load.rewrite(MONTHLY_TOTALS, stale, restated, _month_partition())
    return _compare_totals(before, warehouse.read(MONTHLY_TOTALS))


def _compare_totals(before: DataFrame, after: DataFrame) -> DataFrame:
    combined = before.toDF(
        "admit_month", "claims_before", "payments_before"
    ).unionByName(
        after.toDF("admit_month", "claims_after", "payments_after"),
        allowMissingColumns=True,
    )
    aggs = (coalesce(F.max(name), lit(0)).alias(name) for name in combined.columns[1:])
    return (
        combined.groupBy("admit_month")
        .agg(*aggs)
        .selectExpr(
            "admit_month",
            "claims_before",
            "claims_after",
            "CAST(payments_before AS DOUBLE)",
            "CAST(payments_after AS DOUBLE)",
            "claims_before != claims_after OR payments_before != payments_after AS restated",
        )
    )


def run_restate_monthly_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store the monthly summary, apply the update log, and show how each month was restated."""
    warehouse = Warehouse.scratch(spark)
    initialize_monthly_totals(warehouse, read_source(spark, data_dir, "claims"))
    return restate_monthly_totals(
        warehouse, read_source(spark, data_dir, "claim_updates")
    )
