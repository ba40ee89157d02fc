"""Compact tables fragmented by many small loads, without changing their contents."""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    count_distinct,
    count_if,
    expr,
    input_file_name,
)

from claimstar.functions.money import money_total
from claimstar.maintenance.claim_book import split_by_arrival
from claimstar.maintenance.late_claims import append_claims
from claimstar.operators.frames import create_local_dataframe
from claimstar.schemas import FACT_CLAIMS, FEED_DIMENSIONS, LONG, STRING, Table, columns
from claimstar.sources.feeds import read_feeds
from claimstar.warehouse.load_log import Entry
from claimstar.warehouse.loads import stage_dimensions
from claimstar.warehouse.store import APART, Load, Warehouse


def _month_partition() -> Column:
    return expr("coalesce(STRING(admit_date_key DIV 100), 'undated')")


def _segments_with_superseded_rows(load: Load, table: Table) -> list[Entry]:
    """Return the live segments that contain a superseded row."""
    names = {
        name
        for (name,) in load.read(table.superseded).select("source").distinct().collect()
    }
    return [entry for entry in load.history.live(table) if entry.segment in names]


def compact_table(warehouse: Warehouse, table: Table) -> int:
    """Rewrite segments to drop their superseded rows; return the number of rows written."""
    with warehouse.load() as load:
        stale = _segments_with_superseded_rows(load, table)
        return load.rewrite(table, stale, load.stored(table, stale)) if stale else 0


def compact_fact(warehouse: Warehouse, rows_per_file: int = 5_000_000) -> int:
    """Compact the fact table to one segment per admission month; return the number of rows written.

    Only months that have gained or lost rows since the last compaction are rewritten, in one load.
    Replaced folders written by this ``warehouse`` instance are then deleted. Folders from other
    runs may still have readers, and are left to :meth:`Warehouse.retired_folders`.
    """
    with warehouse.load() as load:
        live = load.history.live(FACT_CLAIMS)
        stale = _segments_with_superseded_rows(load, FACT_CLAIMS)
        uncompacted = [
            entry for entry in live if entry.part in (None, APART) or entry in stale
        ]
        if not uncompacted:
            return 0
        row_counts = dict(
            load.stored(FACT_CLAIMS, uncompacted)
            .groupBy(_month_partition())
            .count()
            .collect()
        )
        overlapping = [
            entry for entry in live if entry.part in row_counts and entry not in stale
        ]
        for entry in overlapping:
            row_counts[entry.part] += entry.row_count
        # Small enough to broadcast: one row per calendar month.
        file_counts = create_local_dataframe(
            warehouse.spark,
            [
                (month, math.ceil(count / rows_per_file))
                for month, count in row_counts.items()
            ],
            columns(month=STRING, files=LONG),
        )
        repartitioned = (
            load.stored(FACT_CLAIMS, uncompacted + overlapping)
            .join(broadcast(file_counts), _month_partition() == file_counts["month"])
            .repartition("month", col("claim_key") % col("files"))
        )
        rows_written = load.rewrite(
            FACT_CLAIMS, uncompacted + overlapping, repartitioned, _month_partition()
        )
    warehouse.free_own_retired()
    return rows_written


def run_compact_fact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the fact table in several appends, compact it, and report claims and files per month."""
    warehouse = Warehouse.scratch(spark)
    feeds = read_feeds(spark, data_dir)
    with warehouse.load() as load:
        stage_dimensions(load, feeds, *FEED_DIMENSIONS)
    for batch_no, batch in enumerate(split_by_arrival(feeds.claims, 3, "feed_pos")):
        append_claims(warehouse, batch, f"part {batch_no}")
    compact_fact(warehouse)

    month_sql = "make_date(admit_date_key DIV 10000, admit_date_key DIV 100 % 100, 1) AS admit_month"
    has_all_keys = " AND ".join(f"{table.key} IS NOT NULL" for table in FEED_DIMENSIONS)
    return (
        warehouse.read(FACT_CLAIMS)
        .withColumn("file", input_file_name())
        .groupBy(expr(month_sql))
        .agg(
            F.count("*").alias("total_claims"),
            F.sum("claim_key").alias("key_sum"),
            count_if(expr(has_all_keys)).alias("linked_claims"),
            money_total("avg_payment").alias("total_payments"),
            count_distinct("file").alias("data_files"),
        )
    )
