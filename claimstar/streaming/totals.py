"""Aggregate tables that are updated incrementally after every micro-batch.

Each batch is pre-aggregated to one row per hospital and period, so high-volume hospitals do not
cause skew. Those rows are then merged into the stored counts and exact sums.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, datediff, expr, lit
from pyspark.sql.streaming import StreamingQuery

from claimstar.functions.dates import month_start
from claimstar.functions.money import as_amount, money_sum, rounded_mean
from claimstar.maintenance.claim_book import ClaimStore
from claimstar.operators.frames import merge_totals
from claimstar.operators.joins import prefilter_by_keys
from claimstar.schemas import DATE, LONG, MONEY, STRING, Table, columns
from claimstar.sources.feeds import get_latest_feed_rows, read_source
from claimstar.streaming.batches import replayed, start_micro_batch_load
from claimstar.warehouse.store import Load, Warehouse

STATE_MONTH_TOTALS = Table(
    "state_month_totals",
    columns(
        state=STRING,
        admit_month=DATE,
        total_claims=LONG,
        paid_claims=LONG,
        total_payments=MONEY,
    ),
)
DAILY_INTAKE = Table(
    "daily_intake",
    columns(
        submitted_day=DATE,
        total_claims=LONG,
        unknown_hospital=LONG,
        missing_dates=LONG,
        filed_late=LONG,
        total_payments=MONEY,
    ),
)
HOSPITAL_TOTALS = Table(
    "hospital_totals",
    columns(
        provider_id=LONG, live_claims=LONG, updated_claims=LONG, total_payments=MONEY
    ),
)
HOSPITAL_CLAIMS = ClaimStore("hospital_totals_claims", ["provider_id", "avg_payment"])

FILING_DEADLINE_DAYS = 90

# The columns that each job reads from its stream.
_STATE_MONTH_INPUT_COLUMNS = ["provider_id", "admit_date", "avg_payment"]
_INTAKE_INPUT_COLUMNS = [
    "submitted_at",
    "provider_id",
    "admit_date",
    "discharge_date",
    "avg_payment",
]
_UPDATE_INPUT_COLUMNS = [
    "update_id",
    "updated_at",
    "update_kind",
    "claim_id",
    *HOSPITAL_CLAIMS.values,
]


def start_state_month_payments(
    warehouse: Warehouse,
    claims: DataFrame,
    hospitals: DataFrame,
    every: str | None = None,
) -> StreamingQuery:
    """Maintain claim counts and payment totals per hospital state and admission month."""
    month = month_start("admit_date").alias("admit_month")

    def stage_batch(load: Load, batch_df: DataFrame) -> None:
        deltas = batch_df.groupBy("provider_id", month).agg(
            count("*").alias("total_claims"),
            count("avg_payment").alias("paid_claims"),
            money_sum("avg_payment").alias("total_payments"),
        )
        batch_hospitals = prefilter_by_keys(hospitals, batch_df, ["provider_id"])
        hospital_states = get_latest_feed_rows(batch_hospitals, "provider_id", "state")
        existing_totals = load.read(STATE_MONTH_TOTALS)
        totals = merge_totals(
            existing_totals,
            deltas.join(hospital_states, "provider_id"),
            ["state", "admit_month"],
        )
        load.replace(STATE_MONTH_TOTALS, totals)

    stream = claims.select(*_STATE_MONTH_INPUT_COLUMNS)
    return start_micro_batch_load(
        stream, warehouse, "state_month_payments", stage_batch, every
    )


def state_month_payments(warehouse: Warehouse) -> DataFrame:
    """Return the stored totals and mean payment per state and month."""
    return warehouse.read(STATE_MONTH_TOTALS).select(
        "state",
        "admit_month",
        "total_claims",
        rounded_mean(col("total_payments"), col("paid_claims"), places=2).alias(
            "avg_payment"
        ),
        col("total_payments").cast("double"),
    )


def start_daily_intake(
    warehouse: Warehouse,
    claims: DataFrame,
    hospitals: DataFrame,
    every: str | None = None,
) -> StreamingQuery:
    """Track claim volume, unknown hospitals, missing dates and late filings per submission day."""
    submitted_day = col("submitted_at").cast("date")
    is_late = datediff(submitted_day, "discharge_date") > FILING_DEADLINE_DAYS

    def stage_batch(load: Load, batch_df: DataFrame) -> None:
        batch_hospitals = prefilter_by_keys(
            hospitals.select("provider_id"), batch_df, ["provider_id"]
        )
        known_hospitals = batch_hospitals.distinct().withColumn("listed", lit(True))
        deltas = (
            batch_df.groupBy("provider_id", submitted_day.alias("submitted_day"))
            .agg(
                count("*").alias("total_claims"),
                expr(
                    "count_if(admit_date IS NULL OR discharge_date IS NULL) AS missing_dates"
                ),
                count_if(is_late).alias("filed_late"),
                money_sum("avg_payment").alias("total_payments"),
            )
            .join(known_hospitals, "provider_id", "left")
            .withColumn("unknown_hospital", expr("IF(listed, 0, total_claims)"))
        )
        load.replace(
            DAILY_INTAKE,
            merge_totals(load.read(DAILY_INTAKE), deltas, ["submitted_day"]),
        )

    stream = claims.select(*_INTAKE_INPUT_COLUMNS)
    return start_micro_batch_load(stream, warehouse, "daily_intake", stage_batch, every)


def daily_intake(warehouse: Warehouse) -> DataFrame:
    """Return the stored intake metrics per submission day."""
    return _convert_totals_to_amounts(warehouse.read(DAILY_INTAKE))


def _aggregate_by_hospital(signed_claims: DataFrame) -> DataFrame:
    return signed_claims.groupBy("provider_id").agg(
        F.sum("sign").alias("live_claims"),
        expr("sum(IF(last_update_id IS NULL, 0, sign))").alias("updated_claims"),
        money_sum("coalesce(sign * avg_payment, 0)").alias("total_payments"),
    )


def initialize_hospital_totals(warehouse: Warehouse, claims: DataFrame) -> None:
    """Seed hospital totals from each claim's latest submission, unless already initialized."""
    if HOSPITAL_CLAIMS.is_open(warehouse.snapshot()):
        return
    with warehouse.load() as load:
        HOSPITAL_CLAIMS.open(load, claims)
        signed_claims = load.read(HOSPITAL_CLAIMS.claims).withColumn("sign", lit(1))
        load.replace(HOSPITAL_TOTALS, _aggregate_by_hospital(signed_claims))


def start_hospital_totals_stream(
    warehouse: Warehouse, updates: DataFrame, every: str | None = None
) -> StreamingQuery:
    """Maintain initialized hospital totals by adding new claim versions and retracting old ones."""

    def stage_batch(load: Load, batch_df: DataFrame) -> None:
        deltas = _aggregate_by_hospital(HOSPITAL_CLAIMS.merge(load, batch_df))
        totals = merge_totals(load.read(HOSPITAL_TOTALS), deltas, ["provider_id"])
        load.replace(HOSPITAL_TOTALS, totals.filter("live_claims > 0"))

    stream = updates.select(*_UPDATE_INPUT_COLUMNS)
    return start_micro_batch_load(
        stream, warehouse, "hospital_totals", stage_batch, every
    )


def hospital_totals(warehouse: Warehouse) -> DataFrame:
    """Return the stored totals for each hospital with at least one active claim."""
    return _convert_totals_to_amounts(warehouse.read(HOSPITAL_TOTALS))


def _convert_totals_to_amounts(totals: DataFrame) -> DataFrame:
    return totals.withColumn("total_payments", as_amount(col("total_payments")))


def run_stream_state_month_payments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the claim feed into payment aggregates per hospital state and admission month."""
    warehouse = Warehouse.scratch(spark)
    hospitals = read_source(spark, data_dir, "hospitals")
    with replayed(spark, data_dir, "claims", _STATE_MONTH_INPUT_COLUMNS) as claims:
        start_state_month_payments(warehouse, claims, hospitals).awaitTermination()
    return state_month_payments(warehouse)


def run_stream_daily_intake(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the claim feed into volume and data quality metrics per submission day."""
    warehouse = Warehouse.scratch(spark)
    hospitals = read_source(spark, data_dir, "hospitals")
    with replayed(spark, data_dir, "claims", _INTAKE_INPUT_COLUMNS) as claims:
        start_daily_intake(warehouse, claims, hospitals).awaitTermination()
    return daily_intake(warehouse)


def run_stream_claim_updates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream inserts, corrections and voids into active claim and payment totals per hospital."""
    warehouse = Warehouse.scratch(spark)
    initialize_hospital_totals(warehouse, read_source(spark, data_dir, "claims"))
    with replayed(spark, data_dir, "claim_updates", _UPDATE_INPUT_COLUMNS) as updates:
        start_hospital_totals_stream(warehouse, updates).awaitTermination()
    return hospital_totals(warehouse)
