"""A merge-on-read table with one current version per claim, maintained from the update log.

Corrections are scattered over all claims, so merging a batch in place would rewrite every file.
A merge only appends the new versions and marks the old ones as superseded. Compaction is a separate
command that removes the superseded rows and can run as infrequently as needed.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, isnull, lit, struct

from claimstar.operators.frames import drop_nulls
from claimstar.operators.joins import prefilter_by_keys
from claimstar.operators.latest import latest
from claimstar.runtime.scratch import materialize, scratch_scope
from claimstar.schemas import (
    CLAIM_SCHEMA,
    LONG,
    Table,
    define_applied_updates_table,
    columns,
    pick,
)
from claimstar.sources.feeds import UPDATE_ORDER, current_claims, read_source
from claimstar.warehouse.store import Load, Snapshot, Warehouse

# Maximum number of ids to collect and push down to the scan for file and page skipping.
_SOUGHT_IDS = 256


def _prune_by_claim_ids(stored: DataFrame, batch: DataFrame) -> DataFrame:
    """Prune a table clustered by claim id to a superset of the rows for the batch's claims."""
    ids = [
        claim_id
        for (claim_id,) in batch.select("claim_id").distinct().take(_SOUGHT_IDS + 1)
    ]
    if len(ids) > _SOUGHT_IDS:
        return prefilter_by_keys(stored, batch, ["claim_id"])
    return stored.filter(col("claim_id").isin(ids))


def record_newer_updates(
    load: Load,
    applied_table: Table,
    updates: DataFrame,
    values: Sequence[str],
    *aggs: Column,
) -> DataFrame:
    """Record and return each claim's latest update if it is newer than any in ``applied_table``.

    The result has ``values``, a ``voided`` flag, and the aggregates ``aggs``. Voids are recorded
    too, so replayed batches and late-arriving older updates have no effect, and batches can be
    applied in any order.
    """
    flagged = drop_nulls(updates, "claim_id").withColumn(
        "voided", expr("update_kind <=> 'void'")
    )
    deduped = latest(
        flagged, ["claim_id"], UPDATE_ORDER, [*values, *UPDATE_ORDER, "voided"], *aggs
    )
    if load.history.live(applied_table):
        version = struct(*UPDATE_ORDER)
        applied = _prune_by_claim_ids(load.read(applied_table), updates).groupBy(
            "claim_id"
        )
        deduped = (
            deduped.join(
                applied.agg(F.max(version).alias("newest")), "claim_id", "left"
            )
            .filter(isnull("newest") | (version > col("newest")))
            .drop("newest")
        )
    new_updates = materialize(deduped, "updates")
    load.append(applied_table, new_updates)
    return new_updates


class ClaimStore:
    """The table ``name`` with the claim columns ``values``, and its log of applied updates."""

    def __init__(self, name: str, values: Sequence[str]):
        self.values = list(values)
        self.applied = define_applied_updates_table(f"{name}_updates")
        self.claims = Table(
            name,
            columns(pick(CLAIM_SCHEMA, "claim_id", *values), last_update_id=LONG),
            required=("claim_id",),
            clustered_by="claim_id",
            companions=(self.applied,),
        )

    def is_open(self, snapshot: Snapshot) -> bool:
        return self.claims.name in snapshot.history.tables()

    def open(self, load: Load, claims: DataFrame) -> None:
        """Initialize the table with the latest submission of each claim in the feed."""
        current = current_claims(claims, *self.values)
        load.replace(self.claims, current.withColumn("last_update_id", lit(None)))

    def merge(self, load: Load, updates: DataFrame) -> DataFrame:
        """Apply updates and return the added (``sign`` 1) and superseded (``sign`` -1) versions.

        Aggregates over the table can be maintained incrementally by summing these signed rows.
        """
        new_updates = record_newer_updates(load, self.applied, updates, self.values)
        existing = _prune_by_claim_ids(load.stored(self.claims), new_updates)
        removed = materialize(
            existing.join(new_updates, "claim_id", "left_semi"), "displaced"
        )
        added = new_updates.filter("NOT voided").withColumnRenamed(
            "update_id", "last_update_id"
        )
        load.revise(self.claims, removed, added)
        cols = self.claims.schema.names
        return added.selectExpr(*cols, "1 AS sign").union(
            removed.selectExpr(*cols, "-1 AS sign")
        )


CURRENT_CLAIMS = ClaimStore("current_claims", CLAIM_SCHEMA.names[1:])


def split_by_arrival(
    rows: DataFrame, count: int, order_col: str = "update_id"
) -> Iterator[DataFrame]:
    """Split a log or feed into at most ``count`` batches by consecutive ranges of ``order_col``."""
    min_id, max_id = rows.agg(F.min(order_col), F.max(order_col)).first()
    if min_id is None:
        return
    width = (max_id - min_id) // count + 1
    for start in range(min_id, max_id + 1, width):
        yield rows.filter(col(order_col).between(start, min(start + width - 1, max_id)))


def merge_claim_updates(
    warehouse: Warehouse, claims: DataFrame, batches: Iterable[DataFrame]
) -> int:
    """Merge batches of updates into ``current_claims``, and return its row count.

    The first run initializes the table from ``claims``. Each batch is a separate load, so an
    interrupted run resumes with the same call: batches that were already merged are no-ops.
    """
    if not CURRENT_CLAIMS.is_open(warehouse.snapshot()):
        with warehouse.load() as load:
            CURRENT_CLAIMS.open(load, claims)
    for batch in batches:
        with scratch_scope(), warehouse.load() as load:
            CURRENT_CLAIMS.merge(load, batch)
    return warehouse.snapshot().row_count(CURRENT_CLAIMS.claims)


def run_merge_claim_updates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge added, corrected and voided claims into the stored claims, batch by batch."""
    warehouse = Warehouse.scratch(spark)
    batches = split_by_arrival(read_source(spark, data_dir, "claim_updates"), count=3)
    merge_claim_updates(warehouse, read_source(spark, data_dir, "claims"), batches)
    return warehouse.read(CURRENT_CLAIMS.claims)
