"""The command that runs a streaming job on a landing directory.

The landing directory has one subdirectory per streaming source: Parquet files are moved into
``claims`` and ``claim_updates``, and CSV files into ``claims_csv``.
"""

from __future__ import annotations

from argparse import Namespace
from collections.abc import Callable
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from claimstar.cli.options import AddCommand, get_warehouse, build_warehouse_parser
from claimstar.sources.feeds import read_source
from claimstar.streaming import alerts, intake, totals
from claimstar.streaming.batches import read_source_stream
from claimstar.warehouse.store import Warehouse

_CSV_INPUT_DIR = "claims_csv"


class _StreamSpec(NamedTuple):
    """A job's start function and its inputs: streaming sources first, then static feeds."""

    start: Callable[..., StreamingQuery]
    arrivals: tuple[str, ...] = ("claims",)
    feeds: tuple[str, ...] = ()


def _start_hospital_totals(
    warehouse: Warehouse, updates: DataFrame, claims: DataFrame, every: str | None
) -> StreamingQuery:
    totals.initialize_hospital_totals(warehouse, claims)
    return totals.start_hospital_totals_stream(warehouse, updates, every)


_STREAMS = {
    "csv-landing": _StreamSpec(intake.start_csv_landing, (_CSV_INPUT_DIR,)),
    "claim-dedup": _StreamSpec(intake.start_claim_dedup),
    "fact-load": _StreamSpec(intake.start_fact_load),
    "state-month-payments": _StreamSpec(
        totals.start_state_month_payments, feeds=("hospitals",)
    ),
    "daily-intake": _StreamSpec(totals.start_daily_intake, feeds=("hospitals",)),
    "hospital-totals": _StreamSpec(
        _start_hospital_totals, ("claim_updates",), ("claims",)
    ),
    "correction-match": _StreamSpec(
        alerts.start_correction_match, ("claims", "claim_updates")
    ),
    "readmission-alerts": _StreamSpec(alerts.start_readmission_alerts),
}


def _stream(spark: SparkSession, args: Namespace) -> bool:
    """Run a streaming job from its checkpoint, either until caught up or indefinitely."""
    spec = _STREAMS[args.job]
    if spec.feeds and not args.data:
        raise SystemExit(
            f"{args.job} needs --data, a folder with the feed of {spec.feeds[0]}"
        )

    def read_stream(name: str) -> DataFrame:
        path = f"{args.landing}/{name}"
        if name == _CSV_INPUT_DIR:
            return intake.read_csv_stream(spark, path, args.files_per_batch)
        return read_source_stream(spark, path, name, args.files_per_batch)

    static_dfs = (read_source(spark, args.data, name) for name in spec.feeds)
    inputs = [*map(read_stream, spec.arrivals), *static_dfs]
    spec.start(get_warehouse(spark, args), *inputs, every=args.every).awaitTermination()
    return True


def add_commands(add_command: AddCommand) -> None:
    parser = add_command("stream", _stream, build_warehouse_parser())
    parser.add_argument("job", choices=_STREAMS)
    parser.add_argument(
        "landing", help="folder with claims, claim_updates or claims_csv in it"
    )
    parser.add_argument(
        "--data", help="folder of Parquet feeds, for the jobs that keep totals"
    )
    parser.add_argument(
        "--every", help='keep running at this interval, such as "5 minutes"'
    )
    parser.add_argument(
        "--files-per-batch", type=int, help="take at most this many at a time"
    )
