"""Commands that provision, load and validate the star schema."""

from __future__ import annotations

import sys
from argparse import Namespace
from datetime import datetime

from pyspark.sql import SparkSession

from claimstar.cli.options import (
    AddCommand,
    read_feeds_from_args,
    get_warehouse,
    build_feed_parser,
    print_metrics,
    build_warehouse_parser,
)
from claimstar.plans.quality.validation import validate_load
from claimstar.sources.delivery import CsvRules
from claimstar.sources.feeds import write_feeds
from claimstar.warehouse.checks import key_integrity_check, required_column_check
from claimstar.warehouse.ingest import read_ingested_feeds
from claimstar.warehouse.provision import provision_star
from claimstar.warehouse.quarantine import refresh_with_quarantine
from claimstar.warehouse.refresh import (
    DeliveryRefused,
    full_refresh,
    refresh,
    refresh_or_refuse,
)

_REFRESHES = {
    "load": refresh,
    "refuse": refresh_or_refuse,
    "quarantine": refresh_with_quarantine,
}


def _provision(spark: SparkSession, args: Namespace) -> bool:
    """Create the namespace and reset its five star schema tables to empty."""
    provision_star(spark, args.namespace, args.location)
    return True


def _load_csv(spark: SparkSession, args: Namespace) -> bool:
    """Overwrite the star schema from a directory of CSV feeds, quarantining malformed lines."""
    rules = CsvRules(args.tolerant, args.multi_line)
    report = full_refresh(
        spark, args.input, get_warehouse(spark, args).namespace.name, rules
    )
    print_metrics(report.loaded_rows)
    print_metrics(
        {f"nulls in {name}": count for name, count in report.required_nulls.items()}
    )
    return True


def _refresh(spark: SparkSession, args: Namespace) -> bool:
    """Overwrite the star schema from feeds; load, quarantine or fail on invalid rows."""
    warehouse = get_warehouse(spark, args)
    feeds = read_feeds_from_args(spark, args)
    try:
        print_metrics(_REFRESHES[args.faults](warehouse, feeds))
    except DeliveryRefused as error:
        print(f"refused: {error}", file=sys.stderr)
        return False
    return True


def _check(spark: SparkSession, args: Namespace) -> bool:
    """Check required columns and keys, reconcile totals with the feeds, and fail on violations."""
    warehouse = get_warehouse(spark, args)
    star = warehouse.star()
    feeds = (
        read_feeds_from_args(spark, args)
        if args.data
        else read_ingested_feeds(warehouse.snapshot())
    )
    failures = [
        *required_column_check(star).filter("null_rows > 0").collect(),
        *key_integrity_check(star).filter("violations > 0").collect(),
        *validate_load(spark, args.namespace, feeds).filter("NOT passed").collect(),
    ]
    for failure in failures:
        print(failure.asDict())
    return not failures


def _convert(spark: SparkSession, args: Namespace) -> bool:
    """Convert feeds to a data directory of Parquet tables for the built-in jobs."""
    write_feeds(
        read_feeds_from_args(spark, args),
        args.output,
        args.submitted_at or datetime.now(),
    )
    return True


def add_commands(add_command: AddCommand) -> None:
    warehouse_opts = build_warehouse_parser()
    feed_opts = build_feed_parser()
    add_command("provision", _provision, warehouse_opts)

    parser = add_command("load-csv", _load_csv, warehouse_opts)
    parser.add_argument("input", help="folder of CSV feeds")
    parser.add_argument(
        "--tolerant",
        action="store_true",
        help="bind columns by name; accept NA, 50.0, 03/01/2024",
    )
    parser.add_argument(
        "--multi-line", action="store_true", help="fields may hold line breaks"
    )

    parser = add_command("refresh", _refresh, warehouse_opts, feed_opts)
    parser.add_argument("data", help="folder of feeds")
    parser.add_argument(
        "--faults",
        choices=_REFRESHES,
        default="refuse",
        help="what to do about faulty rows",
    )

    parser = add_command("check", _check, warehouse_opts, feed_opts)
    parser.add_argument(
        "--data", help="folder of the loaded feeds; not needed after load-csv"
    )

    parser = add_command("convert", _convert, feed_opts)
    parser.add_argument("data", help="folder of feeds")
    parser.add_argument("output", help="the data folder to write")
    parser.add_argument(
        "--submitted-at",
        type=datetime.fromisoformat,
        help="when the claims were sent; else now",
    )
