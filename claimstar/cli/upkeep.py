"""Idempotent maintenance commands that update warehouse tables between refreshes."""

from __future__ import annotations

from argparse import Namespace
from pathlib import Path

from pyspark.sql import SparkSession

from claimstar.cli.options import (
    AddCommand,
    read_feeds_from_args,
    get_warehouse,
    output_result,
    build_feed_parser,
    print_metrics,
    build_output_parser,
    build_warehouse_parser,
)
from claimstar.maintenance.claim_book import (
    CURRENT_CLAIMS,
    split_by_arrival,
    merge_claim_updates,
)
from claimstar.maintenance.compaction import compact_fact, compact_table
from claimstar.maintenance.coverage import store_coverage_history
from claimstar.maintenance.incremental import incremental_refresh
from claimstar.maintenance.late_claims import append_claims
from claimstar.maintenance.ledger import store_payment_ledger
from claimstar.maintenance.monthly_totals import (
    MONTHLY_CLAIMS,
    initialize_monthly_totals,
    restate_monthly_totals,
)
from claimstar.maintenance.patients import repair_late_patients, upsert_patients
from claimstar.schemas import DIM_PATIENTS, FACT_CLAIMS
from claimstar.sources.feeds import read_feeds, read_source
from claimstar.streaming.totals import HOSPITAL_CLAIMS
from claimstar.warehouse.research import publish_research_extract


def _append(spark: SparkSession, args: Namespace) -> bool:
    """Append a named batch of claims to the star schema unless it is already loaded."""
    claims = read_feeds_from_args(spark, args).claims
    print_metrics(
        {"appended": append_claims(get_warehouse(spark, args), claims, args.batch)}
    )
    return True


def _merge_claims(spark: SparkSession, args: Namespace) -> bool:
    """Merge the claim update log into current_claims, which is initialized from the claim feed."""
    claims = read_source(spark, args.data, "claims")
    batches = split_by_arrival(
        read_source(spark, args.data, "claim_updates"), args.batches
    )
    active_count = merge_claim_updates(get_warehouse(spark, args), claims, batches)
    print_metrics({"live claims": active_count})
    return True


def _restate(spark: SparkSession, args: Namespace) -> bool:
    """Apply the claim update log to monthly_totals, and show each month before and after."""
    warehouse = get_warehouse(spark, args)
    initialize_monthly_totals(warehouse, read_source(spark, args.data, "claims"))
    output_result(
        restate_monthly_totals(
            warehouse, read_source(spark, args.data, "claim_updates")
        ),
        args,
    )
    return True


def _upsert_patients(spark: SparkSession, args: Namespace) -> bool:
    """Upsert the patient update log into the patient dimension, preserving surrogate keys."""
    updates = read_source(spark, args.data, "patient_updates")
    patients = upsert_patients(get_warehouse(spark, args), updates)
    print_metrics(dict(sorted(patients.groupBy("change_kind").count().collect())))
    return True


def _repair_patients(spark: SparkSession, args: Namespace) -> bool:
    """Insert missing patients referenced by claims, and backfill those claims' foreign keys."""
    updates = read_source(spark, args.data, "patient_updates")
    output_result(repair_late_patients(get_warehouse(spark, args), updates), args)
    return True


def _coverage_history(spark: SparkSession, args: Namespace) -> bool:
    """Rebuild patient_coverage_history from the patient feed and its full update log."""
    sources = (
        read_source(spark, args.data, name) for name in ("patients", "patient_updates")
    )
    print_metrics(
        {"versions": store_coverage_history(get_warehouse(spark, args), *sources)}
    )
    return True


def _apply_updates(spark: SparkSession, args: Namespace) -> bool:
    """Apply the claim and patient update logs to the star schema in one load, preserving keys."""
    logs = (
        read_source(spark, args.data, name)
        for name in ("claim_updates", "patient_updates")
    )
    print_metrics(incremental_refresh(get_warehouse(spark, args), *logs))
    return True


def _ledger(spark: SparkSession, args: Namespace) -> bool:
    """Rebuild payment_ledger from the claim feed and its full update log."""
    sources = (
        read_source(spark, args.data, name) for name in ("claims", "claim_updates")
    )
    print_metrics(
        {"entries": store_payment_ledger(get_warehouse(spark, args), *sources)}
    )
    return True


def _research_extract(spark: SparkSession, args: Namespace) -> bool:
    """Overwrite research_extract with pseudonymized claims, masking quasi-identifiers."""
    warehouse = get_warehouse(spark, args)
    secret = args.secret_file.read_bytes()
    print_metrics(
        publish_research_extract(
            warehouse, read_feeds(spark, args.data), secret
        )._asdict()
    )
    return True


def _compact(spark: SparkSession, args: Namespace) -> bool:
    """Compact the fact table by admission month, drop superseded rows, and list unused folders."""
    warehouse = get_warehouse(spark, args)
    claim_tables = (
        store.claims for store in (CURRENT_CLAIMS, MONTHLY_CLAIMS, HOSPITAL_CLAIMS)
    )
    print_metrics({FACT_CLAIMS.name: compact_fact(warehouse)})
    print_metrics(
        {
            table.name: compact_table(warehouse, table)
            for table in (DIM_PATIENTS, *claim_tables)
        }
    )
    for folder in warehouse.retired_folders():
        print_metrics({"unused": folder})
    return True


def add_commands(add_command: AddCommand) -> None:
    warehouse_opts = build_warehouse_parser()
    output_opts = build_output_parser()
    parser = add_command("append", _append, warehouse_opts, build_feed_parser())
    parser.add_argument("data", help="folder whose claim feed is the batch")
    parser.add_argument(
        "--batch", required=True, help="name by which a repeat is recognised"
    )

    merge_parser = add_command("merge-claims", _merge_claims, warehouse_opts)
    merge_parser.add_argument(
        "--batches", type=int, default=1, help="loads to cut the log into"
    )
    research_parser = add_command("research-extract", _research_extract, warehouse_opts)
    research_parser.add_argument(
        "--secret-file", type=Path, required=True, help="key of the pseudonyms"
    )
    add_command("compact", _compact, warehouse_opts)
    for parser in (
        merge_parser,
        research_parser,
        add_command("apply-updates", _apply_updates, warehouse_opts),
        add_command("ledger", _ledger, warehouse_opts),
        add_command("restate", _restate, warehouse_opts, output_opts),
        add_command("upsert-patients", _upsert_patients, warehouse_opts),
        add_command("repair-patients", _repair_patients, warehouse_opts, output_opts),
        add_command("coverage-history", _coverage_history, warehouse_opts),
    ):
        parser.add_argument("data", help="folder of Parquet feeds and update logs")
