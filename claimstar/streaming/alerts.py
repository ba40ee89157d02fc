"""Streaming alerts that match pairs of rows arriving in either order and with unbounded delay."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql.functions import (
    array,
    col,
    collect_list,
    explode,
    expr,
    floor,
    unix_date,
    when,
)
from pyspark.sql.streaming import StreamingQuery

from claimstar.functions.money import to_cents, to_dollars
from claimstar.operators.frames import drop_nulls
from claimstar.operators.joins import fan_out_join, prefilter_by_keys
from claimstar.operators.skew import apply_by_key_size
from claimstar.schemas import (
    DATE,
    DOUBLE,
    LONG,
    SOURCE_SCHEMAS,
    STRING,
    Table,
    columns,
    pick,
)
from claimstar.streaming.batches import (
    filter_to_lookback,
    replayed,
    start_micro_batch_load,
)
from claimstar.warehouse.store import Load, Warehouse

CORRECTION_DAYS = 30
READMISSION_DAYS = 30

CORRECTION_MATCHES = Table(
    "correction_matches",
    columns(
        feed_pos=LONG,
        update_id=LONG,
        claim_id=STRING,
        update_kind=STRING,
        hours_after=LONG,
        payment_change=DOUBLE,
    ),
)
_CLAIM_INPUT_COLUMNS = ["feed_pos", "submitted_at", "claim_id", "avg_payment"]
_UPDATE_INPUT_COLUMNS = [
    "update_id",
    "updated_at",
    "update_kind",
    "claim_id",
    "avg_payment",
]
_SEEN_CLAIMS = Table(
    "correction_claims",
    columns(pick(SOURCE_SCHEMAS["claims"], *_CLAIM_INPUT_COLUMNS), day=DATE),
)
_SEEN_UPDATES = Table(
    "correction_updates",
    columns(pick(SOURCE_SCHEMAS["claim_updates"], *_UPDATE_INPUT_COLUMNS), day=DATE),
)

READMISSION_ALERTS = Table(
    "readmission_alerts",
    columns(
        patient_id=STRING, discharge_date=DATE, readmit_date=DATE, days_between=LONG
    ),
)
_SEEN_STAYS = Table(
    "readmission_stays",
    pick(
        SOURCE_SCHEMAS["claims"],
        "claim_id",
        "patient_id",
        "admit_date",
        "discharge_date",
    ),
)


def _match_corrections(claims: DataFrame, updates: DataFrame) -> DataFrame:
    """Join each claim row to the distinct updates made to its claim within the next 30 days.

    The range join is binned into 30-day periods, so only the same or adjacent periods are compared.
    """
    period = floor(unix_date("day") / CORRECTION_DAYS)
    payment_cents = to_cents("avg_payment")
    binned_claims = claims.select(
        "feed_pos",
        "claim_id",
        "submitted_at",
        payment_cents.alias("paid"),
        period.alias("period"),
    )
    binned_updates = updates.select(
        "update_id",
        "claim_id",
        "update_kind",
        "updated_at",
        when(col("update_kind") == "void", 0).otherwise(payment_cents).alias("repaid"),
        explode(array(period, period - 1)).alias("period"),
    )
    return (
        fan_out_join(binned_claims, binned_updates, ["claim_id", "period"], "feed_pos")
        .withColumn("wait", expr("updated_at - submitted_at"))
        .filter(f"wait BETWEEN INTERVAL '0' DAY AND INTERVAL '{CORRECTION_DAYS}' DAY")
        .withColumn("hours_after", expr("wait DIV INTERVAL '1' HOUR"))
        .withColumn("payment_change", to_dollars(expr("repaid - paid")))
    )


def _stage_correction_matches(load: Load, batch_df: DataFrame) -> None:
    existing_claims = load.read(_SEEN_CLAIMS)
    updates = _SEEN_UPDATES.conform(drop_nulls(batch_df, "update_id"))
    recent_updates = filter_to_lookback(
        load.read(_SEEN_UPDATES), "day", updates.select("day")
    )
    seen_update_ids = prefilter_by_keys(
        recent_updates.select("update_id"), updates, ["update_id"]
    )
    unseen_updates = updates.distinct().join(seen_update_ids, "update_id", "left_anti")
    load.append_all(
        {_SEEN_UPDATES: unseen_updates, _SEEN_CLAIMS: drop_nulls(batch_df, "feed_pos")}
    )

    new_claims = load.added(_SEEN_CLAIMS)
    new_updates = load.added(_SEEN_UPDATES)
    candidate_updates = filter_to_lookback(
        load.read(_SEEN_UPDATES), "day", new_claims.select("day")
    )
    candidate_claims = filter_to_lookback(
        existing_claims, "day", new_updates.select("day"), CORRECTION_DAYS
    )
    matches = _match_corrections(
        new_claims, prefilter_by_keys(candidate_updates, new_claims, ["claim_id"])
    ).unionByName(
        _match_corrections(
            prefilter_by_keys(candidate_claims, new_updates, ["claim_id"]), new_updates
        )
    )
    load.append(CORRECTION_MATCHES, matches)


def start_correction_match(
    warehouse: Warehouse,
    claims: DataFrame,
    updates: DataFrame,
    every: str | None = None,
) -> StreamingQuery:
    """Start a query that matches submissions to corrections or voids made within 30 days.

    Each match is appended to ``correction_matches`` exactly once, in the micro-batch where its
    second row arrives.
    """
    claim_events = claims.selectExpr(*_CLAIM_INPUT_COLUMNS, "DATE(submitted_at) AS day")
    update_events = updates.selectExpr(
        *_UPDATE_INPUT_COLUMNS, "DATE(updated_at) AS day"
    )
    events = drop_nulls(
        claim_events.unionByName(update_events, allowMissingColumns=True), "claim_id"
    )
    return start_micro_batch_load(
        events, warehouse, "correction_match", _stage_correction_matches, every
    )


def _detect_readmissions(stays: DataFrame) -> DataFrame:
    """Find admissions 1 to 30 days after the same patient's discharge on a different claim.

    Stays are aggregated to one row per patient and day, so each discharge scans at most 30 later
    rows. Each row keeps the min and max claim id of its admissions and of its discharges, which is
    enough to tell whether the day has any claim other than a given one.
    """
    unpivot_expr = "stack(2, admit_date, claim_id, NULL, discharge_date, NULL, claim_id) AS (date, in, out)"
    min_max_exprs = (
        f"{agg}(`{direction}`) AS {agg}_{direction}"
        for agg in ("min", "max")
        for direction in ("in", "out")
    )
    readmission_window = (
        Window.partitionBy("patient_id")
        .orderBy("day")
        .rangeBetween(1, READMISSION_DAYS)
    )
    admission = expr("IF(min_in IS NULL, NULL, struct(day, min_in, max_in))")
    return (
        stays.selectExpr("patient_id", unpivot_expr)
        .groupBy("patient_id", unix_date("date").alias("day"))
        .agg(*map(expr, min_max_exprs))
        .withColumn("returns", collect_list(admission).over(readmission_window))
        .filter("min_out IS NOT NULL")
        .withColumn("back", explode("returns"))
        .filter("min_out != back.max_in OR max_out != back.min_in")
        .selectExpr(
            "patient_id",
            "date_from_unix_date(day) AS discharge_date",
            "date_from_unix_date(back.day) AS readmit_date",
            "back.day - day AS days_between",
        )
    )


def _stage_readmission_alerts(load: Load, batch_df: DataFrame) -> None:
    existing_stays = load.read(_SEEN_STAYS)
    load.append(_SEEN_STAYS, batch_df)
    new_stays = load.added(_SEEN_STAYS)

    def prefilter_history(history: DataFrame) -> DataFrame:
        recent = filter_to_lookback(
            history, "discharge_date", new_stays.select("admit_date"), READMISSION_DAYS
        )
        return prefilter_by_keys(recent, new_stays, ["patient_id"])

    alerts = apply_by_key_size(
        new_stays.unionByName(prefilter_history(existing_stays)),
        "patient_id",
        _detect_readmissions,
        _detect_readmissions,
    )
    # The prefilter may keep other patients' stays but drop their existing alerts, so restrict to
    # this batch's patients to avoid duplicate alerts.
    batch_alerts = alerts.join(
        new_stays.select("patient_id").distinct(), "patient_id", "left_semi"
    )
    existing_alerts = prefilter_history(load.read(READMISSION_ALERTS))
    alert_keys = ["patient_id", "discharge_date", "readmit_date"]
    load.append(
        READMISSION_ALERTS, batch_alerts.join(existing_alerts, alert_keys, "left_anti")
    )


def start_readmission_alerts(
    warehouse: Warehouse, claims: DataFrame, every: str | None = None
) -> StreamingQuery:
    """Start a query that writes an alert as soon as two claims show a 30-day readmission."""
    claims_with_ids = drop_nulls(claims, "claim_id", "patient_id")
    stays = _SEEN_STAYS.conform(claims_with_ids.filter("discharge_date >= admit_date"))
    return start_micro_batch_load(
        stays, warehouse, "readmission_alerts", _stage_readmission_alerts, every
    )


def run_stream_correction_match(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream claims and updates, reporting submissions corrected or voided within 30 days."""
    warehouse = Warehouse.scratch(spark)
    with (
        replayed(spark, data_dir, "claims", _CLAIM_INPUT_COLUMNS) as claims,
        replayed(spark, data_dir, "claim_updates", _UPDATE_INPUT_COLUMNS) as updates,
    ):
        start_correction_match(warehouse, claims, updates).awaitTermination()
    return warehouse.read(CORRECTION_MATCHES)


def run_stream_readmission_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the claim feed, raising an alert for each readmission within 30 days."""
    warehouse = Warehouse.scratch(spark)
    with replayed(spark, data_dir, "claims", _SEEN_STAYS.schema.names) as claims:
        start_readmission_alerts(warehouse, claims).awaitTermination()
    return warehouse.read(READMISSION_ALERTS)
