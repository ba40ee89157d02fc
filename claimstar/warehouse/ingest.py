"""Ingest a CSV delivery into one typed table per feed, tracking the outcome of every line."""

from __future__ import annotations

from collections.abc import Collection

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, transform, when

from claimstar.functions.csv_fields import split_fields
from claimstar.operators.frames import create_local_dataframe
from claimstar.schemas import FEED_SCHEMAS, LONG, STRING, Table, columns, pick
from claimstar.sources.delivery import (
    ACCEPTED,
    CsvRules,
    get_accepted_rows,
    validate_lines,
    parse_file_headers,
    read_delivery,
    rejected_lines,
    list_ignored_files,
)
from claimstar.sources.feeds import Feeds
from claimstar.warehouse.store import Load, Snapshot, Warehouse

FEED_TABLES = {
    feed: Table(f"feed_{feed}", columns(columns(feed_pos=LONG), schema))
    for feed, schema in FEED_SCHEMAS.items()
}
REJECTED_LINES = Table(
    "rejected_lines",
    columns(
        line_id=LONG, feed=STRING, file_name=STRING, reason=STRING, line_text=STRING
    ),
)

# Reason recorded in the rejected lines table for an entire file that matches no feed.
UNREAD_FILE = "unread_file"


def stage_delivery(
    load: Load,
    delivery_dir: str,
    rules: CsvRules = CsvRules(),
    feeds: Collection[str] = tuple(FEED_TABLES),
) -> DataFrame:
    """Overwrite the typed feed tables and rejected lines; return every line with its outcome."""
    spark = load.warehouse.spark
    lines_df = read_delivery(spark, delivery_dir, rules.multi_line, feeds)
    validated_df = validate_lines(
        lines_df, parse_file_headers(lines_df, rules.tolerant), feeds, rules.tolerant
    )
    rejected_df = rejected_lines(validated_df)
    if ignored_files := [
        (name, UNREAD_FILE) for name in list_ignored_files(spark, delivery_dir)
    ]:
        ignored_df = create_local_dataframe(
            spark, ignored_files, pick(REJECTED_LINES.schema, "file_name", "reason")
        )
        rejected_df = rejected_df.unionByName(ignored_df, allowMissingColumns=True)
    accepted_by_table = {
        FEED_TABLES[feed]: get_accepted_rows(validated_df, feed) for feed in feeds
    }
    load.replace_all(accepted_by_table | {REJECTED_LINES: rejected_df})
    return validated_df


def read_ingested_feeds(snapshot: Snapshot) -> Feeds:
    """Return the snapshot's typed feed tables as input for any job that takes feeds."""
    return Feeds(lambda feed: snapshot.read(FEED_TABLES[feed]))


def ingest_delivery(
    warehouse: Warehouse, delivery_dir: str, rules: CsvRules = CsvRules()
) -> DataFrame:
    """Validate the CSV feeds against their schemas, store them, and return each line's outcome.

    Accepted lines include their raw ``fields`` with quoting removed; empty fields are null.
    """
    with warehouse.load() as load:
        validated_df = stage_delivery(load, delivery_dir, rules)
    raw_fields = split_fields(coalesce("rewritten", "line_text"))
    fields = transform(raw_fields, lambda field: when(field != "", field))
    return validated_df.select(
        "line_id",
        "feed",
        "outcome",
        when(col("outcome") == ACCEPTED, fields).alias("fields"),
    )


def run_csv_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest the CSV delivery into typed tables and return the outcome of each line."""
    return ingest_delivery(Warehouse.scratch(spark), data_dir)
