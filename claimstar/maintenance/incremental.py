"""Incrementally refresh the star schema from both change logs; cost scales with the log size."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from claimstar.maintenance.claim_book import record_newer_updates
from claimstar.maintenance.late_claims import get_max_claim_key, find_missing_dates
from claimstar.maintenance.patients import stage_patient_updates, resolve_patient_keys
from claimstar.operators.frames import drop_nulls
from claimstar.operators.joins import prefilter_by_keys, skew_safe_join
from claimstar.operators.numbering import surrogate_key
from claimstar.runtime.scratch import materialize, scratch_scope
from claimstar.schemas import (
    CLAIM_SCHEMA,
    DIM_DATE,
    FACT_CLAIMS,
    FACT_UPDATES,
    REMOVED_CLAIMS,
)
from claimstar.sources.feeds import read_feeds, read_source
from claimstar.warehouse.refresh import refresh
from claimstar.warehouse.star import Star, resolve_keys
from claimstar.warehouse.store import Load, Warehouse


def incremental_refresh(
    warehouse: Warehouse, claim_updates: DataFrame, patient_updates: DataFrame
) -> dict[str, int]:
    """Apply both logs in one load, preserving surrogate keys; return the rows written per table.

    A claim's latest update replaces all its fact rows with one row under their highest key, or
    deletes them if it is a void. New claims get the next keys, in order of first arrival. Patient
    keys are backfilled on claims whose patient is now in the dimension. Updates that were already
    applied have no effect.
    """
    with scratch_scope(), warehouse.load() as load:
        stage_patient_updates(load, patient_updates)
        first_arrival = F.min("update_id").alias("first_arrival")
        cols = CLAIM_SCHEMA.names[1:]
        new_updates = record_newer_updates(
            load, FACT_UPDATES, claim_updates, cols, first_arrival
        )

        fact = load.stored(FACT_CLAIMS)
        ids = new_updates.select("claim_id")
        existing = prefilter_by_keys(
            fact.select("claim_key", "claim_id", "segment"), ids, ["claim_id"]
        )
        superseded = materialize(
            skew_safe_join(existing, ids, ["claim_id"], "left_semi", "claim_key"),
            "displaced",
        )
        upserts = materialize(
            _assign_claim_keys(load, new_updates, superseded), "versions"
        )
        unmatched = drop_nulls(fact, "unmatched_patient_id").join(
            superseded, "claim_key", "left_anti"
        )
        backfilled = materialize(resolve_patient_keys(load, unmatched), "relinked")

        with_feed_pos = upserts.withColumn("feed_pos", col("update_id"))
        resolved = resolve_keys(with_feed_pos, Star(load.read)).drop("feed_pos")
        load.revise(
            FACT_CLAIMS,
            old=superseded.unionByName(backfilled.select(*superseded.columns)),
            new=FACT_CLAIMS.conform(resolved).unionByName(
                FACT_CLAIMS.conform(backfilled)
            ),
        )
        removed = superseded.join(upserts, "claim_key", "left_anti")
        load.append_all(
            {REMOVED_CLAIMS: removed, DIM_DATE: find_missing_dates(load, upserts)}
        )
    return load.loaded_rows


def _assign_claim_keys(
    load: Load, new_updates: DataFrame, superseded: DataFrame
) -> DataFrame:
    max_keys = superseded.groupBy("claim_id").agg(F.max("claim_key").alias("claim_key"))
    upserts = new_updates.filter("NOT voided").join(max_keys, "claim_id", "left")
    new_claims = upserts.filter("claim_key IS NULL").drop("claim_key")
    inserts = surrogate_key(
        new_claims, "claim_key", "first_arrival", after=get_max_claim_key(load)
    )
    return drop_nulls(upserts, "claim_key").unionByName(inserts)


def run_incremental_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the star schema, apply the claim and patient change logs, and return the fact table."""
    warehouse = Warehouse.scratch(spark)
    refresh(warehouse, read_feeds(spark, data_dir))
    logs = (
        read_source(spark, data_dir, name)
        for name in ("claim_updates", "patient_updates")
    )
    incremental_refresh(warehouse, *logs)
    return warehouse.read(FACT_CLAIMS)
