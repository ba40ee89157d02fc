"""Shared CLI option groups and the helpers that apply them."""

from __future__ import annotations

from argparse import ArgumentParser, Namespace
from collections.abc import Callable, Mapping

from pyspark.sql import DataFrame, SparkSession

from claimstar.sources.delivery import read_csv_feeds
from claimstar.sources.exports import EXPORT_FORMATS, export
from claimstar.sources.feeds import Feeds, read_feeds
from claimstar.warehouse.store import Warehouse

# A command returns True on success. Its docstring is used as its help text.
Command = Callable[[SparkSession, Namespace], bool]
# Takes a name, a command and parent parsers with shared options, and returns the subparser.
AddCommand = Callable[..., ArgumentParser]

_SHOWN_ROWS = 50


def build_warehouse_parser() -> ArgumentParser:
    parser = ArgumentParser(add_help=False)
    parser.add_argument(
        "--namespace", required=True, help="catalog namespace of the warehouse"
    )
    parser.add_argument(
        "--location", help="its folder; always needed if there is no metastore"
    )
    return parser


def get_warehouse(spark: SparkSession, args: Namespace) -> Warehouse:
    if args.location:
        return Warehouse.create(spark, args.namespace, args.location)
    return Warehouse(spark, args.namespace)


def build_feed_parser() -> ArgumentParser:
    parser = ArgumentParser(add_help=False)
    parser.add_argument(
        "--csv", action="store_true", help="the feeds are CSV files, not Parquet"
    )
    parser.add_argument(
        "--multi-line", action="store_true", help="CSV fields may hold line breaks"
    )
    parser.add_argument(
        "--date-format", default="yyyy-MM-dd", help="how the CSV files write dates"
    )
    return parser


def read_feeds_from_args(spark: SparkSession, args: Namespace) -> Feeds:
    if args.csv:
        return read_csv_feeds(spark, args.data, args.multi_line, args.date_format)
    return read_feeds(spark, args.data)


def build_output_parser() -> ArgumentParser:
    parser = ArgumentParser(add_help=False)
    parser.add_argument(
        "--output", help="folder for the whole result; otherwise it is previewed"
    )
    parser.add_argument("--format", choices=EXPORT_FORMATS, default="parquet")
    return parser


def output_result(df: DataFrame, args: Namespace) -> None:
    if args.output:
        export(df, args.output, args.format)
    else:
        df.show(_SHOWN_ROWS, truncate=40)


def print_metrics(metrics: Mapping[str, object]) -> None:
    for name, value in metrics.items():
        print(f"{name}: {value}")
