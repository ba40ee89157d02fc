"""Loaders for individual star tables, and the staging steps shared by the refresh jobs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from claimstar.runtime.session import map_concurrently
from claimstar.schemas import (
    DIM_DATE,
    DIM_DIAGNOSES,
    DIM_HOSPITALS,
    DIM_PATIENTS,
    FACT_CLAIMS,
    FEED_DIMENSIONS,
    FEED_BY_TABLE,
    Table,
)
from claimstar.sources.feeds import Feeds, read_feeds
from claimstar.warehouse.star import Star, build_calendar, build_dimension, build_fact
from claimstar.warehouse.store import APART, Load, Warehouse


def truncate_and_load(warehouse: Warehouse, table: Table, df: DataFrame) -> int:
    """Overwrite the table with ``df``, matching columns by name, and return the row count."""
    with warehouse.load() as load:
        return load.replace(table, df)


def merge_small_segments(
    warehouse: Warehouse, table: Table, at_least: int = 32, small_rows: int = 10_000_000
) -> int:
    """Compact the table's small segments into one when their number reaches ``at_least``.

    This keeps frequent appends from slowing down reads. Returns the number of rows rewritten.
    """
    live_segments = warehouse.history().live(table)
    small_segments = [
        seg
        for seg in live_segments
        if seg.part in (None, APART) and seg.row_count < small_rows
    ]
    if len(small_segments) < at_least:
        return 0
    with warehouse.load() as load:
        return load.rewrite(table, small_segments, load.stored(table, small_segments))


def stage_dimensions(load: Load, feeds: Feeds, *tables: Table) -> None:
    """Overwrite the given dimensions (all four by default) within a load."""

    def stage_dimension(table: Table) -> None:
        if table is DIM_DATE:
            load.replace(table, build_calendar(feeds.claims))
        else:
            load.replace(table, build_dimension(table, feeds[FEED_BY_TABLE[table]]))

    map_concurrently(
        load.warehouse.spark, stage_dimension, tables or (*FEED_DIMENSIONS, DIM_DATE)
    )


def stage_fact(load: Load, claims: DataFrame) -> None:
    """Overwrite the fact table within a load, looking up foreign keys in that load's dimensions."""
    load.replace(FACT_CLAIMS, build_fact(claims, Star(load.read)))


def load_dimension(warehouse: Warehouse, feeds: Feeds, table: Table) -> int:
    """Rebuild one dimension and return its row count.

    Surrogate keys are regenerated, so an existing fact table must be reloaded afterwards.
    """
    with warehouse.load() as load:
        stage_dimensions(load, feeds, table)
    return load.loaded_rows[table.name]


def load_fact(warehouse: Warehouse, feeds: Feeds) -> int:
    """Rebuild the fact table and the three feed dimensions it references; return its row count."""
    with warehouse.load() as load:
        stage_dimensions(load, feeds, *FEED_DIMENSIONS)
        stage_fact(load, feeds.claims)
    return load.loaded_rows[FACT_CLAIMS.name]


def _load_and_read_dimension(
    spark: SparkSession, data_dir: str, table: Table
) -> DataFrame:
    warehouse = Warehouse.scratch(spark)
    load_dimension(warehouse, read_feeds(spark, data_dir), table)
    return warehouse.read(table)


def run_dim_hospitals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the hospital dimension: every feed row, with gap-free surrogate keys in feed order."""
    return _load_and_read_dimension(spark, data_dir, DIM_HOSPITALS)


def run_dim_patients(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the patient dimension: every feed row, with gap-free surrogate keys and age bands."""
    return _load_and_read_dimension(spark, data_dir, DIM_PATIENTS)


def run_dim_diagnoses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the diagnosis dimension: every feed row, with gap-free surrogate keys in feed order."""
    return _load_and_read_dimension(spark, data_dir, DIM_DIAGNOSES)


def run_dim_date(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the date dimension from the admission and discharge dates in the claims feed."""
    return _load_and_read_dimension(spark, data_dir, DIM_DATE)


def run_fact_claims(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the claims fact table, mapping natural keys to surrogate keys and dates to date keys."""
    warehouse = Warehouse.scratch(spark)
    load_fact(warehouse, read_feeds(spark, data_dir))
    return warehouse.read(FACT_CLAIMS)
