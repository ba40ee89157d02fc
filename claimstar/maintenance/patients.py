"""Update the patient dimension while preserving the surrogate keys that the fact table uses."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, expr, lit, struct, when

from claimstar.functions.rules import age_band
from claimstar.operators.frames import drop_nulls
from claimstar.operators.joins import lookup_surrogate_key, prefilter_by_keys
from claimstar.operators.latest import latest
from claimstar.operators.numbering import surrogate_key
from claimstar.runtime.scratch import materialize, scratch_scope
from claimstar.schemas import DIM_PATIENTS, FACT_CLAIMS, FEED_SCHEMAS
from claimstar.sources.feeds import UPDATE_ORDER, read_feeds, read_source
from claimstar.warehouse.loads import load_dimension
from claimstar.warehouse.refresh import refresh
from claimstar.warehouse.store import APART, Load, Warehouse

_ATTRIBUTE_COLUMNS = FEED_SCHEMAS["patients"].names[1:]


def _get_latest_updates(updates: DataFrame) -> DataFrame:
    first_arrival = F.min("update_id").alias("first_arrival")
    valid_rows = drop_nulls(updates, "patient_id")
    return latest(
        valid_rows,
        ["patient_id"],
        UPDATE_ORDER,
        [*_ATTRIBUTE_COLUMNS, *UPDATE_ORDER],
        first_arrival,
    )


def _to_dimension_rows(patients: DataFrame) -> DataFrame:
    return DIM_PATIENTS.conform(patients.withColumn("age_group", age_band(col("age"))))


def stage_patient_updates(load: Load, updates: DataFrame) -> DataFrame:
    """Upsert each patient's latest update within a load, and return the upserted rows.

    An existing id is overwritten on its highest key, the one that claims reference. New ids get new
    keys in order of first arrival. Each row records its source update, so a replayed or older
    update has no effect. No existing file is rewritten.
    """
    existing = latest(
        prefilter_by_keys(load.stored(DIM_PATIENTS), updates, ["patient_id"]),
        ["patient_id"],
        ["patient_key"],
        ["patient_key", "segment", *_ATTRIBUTE_COLUMNS, *UPDATE_ORDER],
    ).select(
        "patient_id",
        "patient_key",
        "segment",
        struct(*_ATTRIBUTE_COLUMNS).alias("held_details"),
        struct(*UPDATE_ORDER).alias("held_stamp"),
    )
    joined = materialize(
        _get_latest_updates(updates).join(existing, "patient_id", "left"), "offers"
    )

    has_changed = struct(*_ATTRIBUTE_COLUMNS) != col("held_details")
    updated = joined.filter(struct(*UPDATE_ORDER) > col("held_stamp")).withColumn(
        "change_kind", when(has_changed, "updated")
    )
    new_patients = joined.filter("patient_key IS NULL").drop("patient_key")
    inserted = surrogate_key(
        new_patients, "patient_key", "first_arrival", after=load.row_count(DIM_PATIENTS)
    ).withColumn("change_kind", lit("inserted"))
    changes = materialize(updated.unionByName(inserted), "changes")
    load.revise(DIM_PATIENTS, updated, _to_dimension_rows(changes))
    return changes


def upsert_patients(warehouse: Warehouse, updates: DataFrame) -> DataFrame:
    """Commit :func:`stage_patient_updates`; return the dimension with a ``change_kind`` column."""
    with warehouse.load() as load:
        changes = stage_patient_updates(load, updates)
    return (
        warehouse.read(DIM_PATIENTS)
        .join(changes.select("patient_key", "change_kind"), "patient_key", "left")
        .fillna({"change_kind": "unchanged"})
    )


def repair_late_patients(warehouse: Warehouse, updates: DataFrame) -> DataFrame:
    """Insert patients who have claims but no dimension row, and backfill those claims' keys.

    New keys follow the order of each patient's first claim, and attributes come from ``updates``
    where available. The result has one row per inserted patient, so it is empty on a rerun.
    """
    with scratch_scope(), warehouse.load() as load:
        unmatched = drop_nulls(load.stored(FACT_CLAIMS), "unmatched_patient_id")
        late_patients = materialize(
            unmatched.groupBy(col("unmatched_patient_id").alias("patient_id")).agg(
                F.min("claim_key").alias("first_claim")
            ),
            "waiting",
        )
        _add_missing_patients(load, late_patients, updates)
        _backfill_patient_keys(load, unmatched)

    new_patients = load.added(DIM_PATIENTS)
    linked_count = expr(
        "count_if(hospital_key IS NOT NULL AND diagnosis_key IS NOT NULL) AS linked"
    )
    backfilled = load.added(FACT_CLAIMS)
    claim_counts = backfilled.groupBy("patient_key").agg(
        count("*").alias("rows"), linked_count
    )
    return new_patients.join(claim_counts, "patient_key").selectExpr(
        "patient_id",
        "patient_key",
        "rows AS repaired_claims",
        "linked AS linked_claims",
        "update_id IS NOT NULL AS resolved",
        "age",
        "state",
        "insurance_type",
    )


def _add_missing_patients(
    load: Load, late_patients: DataFrame, updates: DataFrame
) -> None:
    existing = prefilter_by_keys(load.read(DIM_PATIENTS), late_patients, ["patient_id"])
    missing = materialize(
        late_patients.groupBy("patient_id")
        .agg(F.min("first_claim").alias("first_claim"))
        .join(existing.select("patient_id").distinct(), "patient_id", "left_anti")
        .join(_get_latest_updates(updates), "patient_id", "left"),
        "missing",
    )
    keyed = surrogate_key(
        missing, "patient_key", "first_claim", load.row_count(DIM_PATIENTS)
    )
    load.append(DIM_PATIENTS, _to_dimension_rows(keyed))


def resolve_patient_keys(load: Load, unmatched: DataFrame) -> DataFrame:
    """Look up patient keys for ``unmatched`` fact rows, and return the rows that now match."""
    claims = unmatched.drop("patient_key").withColumnRenamed(
        "unmatched_patient_id", "patient_id"
    )
    keyed = lookup_surrogate_key(
        claims, load.read(DIM_PATIENTS), "patient_id", "patient_key", "claim_key"
    )
    return drop_nulls(keyed, "patient_key")


def _backfill_patient_keys(load: Load, unmatched: DataFrame) -> None:
    """Rewrite only the claims that are missing a patient key.

    Loads write these claims to separate segments, which can be retired whole. They share segments
    with other claims only after compaction.
    """
    isolated = [
        entry for entry in load.history.live(FACT_CLAIMS) if entry.part == APART
    ]
    compacted_rows = unmatched.filter(
        ~col("segment").isin([entry.segment for entry in isolated])
    )
    load.retire(FACT_CLAIMS, isolated)
    load.revise(FACT_CLAIMS, compacted_rows, resolve_patient_keys(load, unmatched))


def run_upsert_patients(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the patient dimension, then apply the update log to it, preserving surrogate keys."""
    warehouse = Warehouse.scratch(spark)
    load_dimension(warehouse, read_feeds(spark, data_dir), DIM_PATIENTS)
    return upsert_patients(warehouse, read_source(spark, data_dir, "patient_updates"))


def run_repair_late_patients(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the star schema, then insert late-arriving patients and backfill their claims' keys."""
    warehouse = Warehouse.scratch(spark)
    refresh(warehouse, read_feeds(spark, data_dir))
    return repair_late_patients(
        warehouse, read_source(spark, data_dir, "patient_updates")
    )
