"""Analysis commands: reports, SQL queries, built-in jobs and models."""

from __future__ import annotations

from argparse import Namespace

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
from claimstar.jobs import all_jobs
from claimstar.models.claim_models import MODEL_SPECS, backtest, score_claims
from claimstar.models.training import evaluate_predictions, save_model, load_model
from claimstar.plans.reports.suite import STANDARD_REPORTS, SUMMARIES, publish_reports

_REPORTS = {report.__name__: report for report in (*STANDARD_REPORTS, *SUMMARIES)}


def _report(spark: SparkSession, args: Namespace) -> bool:
    """Publish the ten standard reports."""
    namespace = get_warehouse(spark, args).namespace.name
    publish_reports(spark, namespace, args.output).show(truncate=False)
    return True


def _show(spark: SparkSession, args: Namespace) -> bool:
    """Run one standard report or summary against the star schema."""
    output_result(_REPORTS[args.report](get_warehouse(spark, args).star()), args)
    return True


def _sql(spark: SparkSession, args: Namespace) -> bool:
    """Run a SQL query, resolving unqualified table names in the warehouse namespace."""
    output_result(get_warehouse(spark, args).namespace.sql(args.query), args)
    return True


def _run(spark: SparkSession, args: Namespace) -> bool:
    """Run a built-in job on a data directory."""
    output_result(all_jobs()[args.job](spark, args.data), args)
    return True


def _train(spark: SparkSession, args: Namespace) -> bool:
    """Train a model on earlier admissions, save it, and evaluate it on later admissions."""
    model, predictions = backtest(
        MODEL_SPECS[args.model], read_feeds_from_args(spark, args), args.before_year
    )
    save_model(get_warehouse(spark, args), model)
    print_metrics(evaluate_predictions(predictions).first().asDict())
    return True


def _score(spark: SparkSession, args: Namespace) -> bool:
    """Score every claim in the feeds with a saved model."""
    model = load_model(get_warehouse(spark, args), MODEL_SPECS[args.model])
    output_result(score_claims(model, read_feeds_from_args(spark, args)), args)
    return True


def add_commands(add_command: AddCommand) -> None:
    warehouse_opts = build_warehouse_parser()
    feed_opts = build_feed_parser()
    output_opts = build_output_parser()
    add_command("report", _report, warehouse_opts).add_argument(
        "output", help="folder for the reports"
    )
    add_command("show", _show, warehouse_opts, output_opts).add_argument(
        "report", choices=_REPORTS
    )
    add_command("sql", _sql, warehouse_opts, output_opts).add_argument("query")

    parser = add_command("run", _run, output_opts)
    parser.add_argument(
        "job", choices=all_jobs(), metavar="job", help="see the jobs command"
    )
    parser.add_argument("data", help="folder of Parquet feeds")

    train_parser = add_command("train", _train, warehouse_opts, feed_opts)
    train_parser.add_argument(
        "--before-year", type=int, required=True, help="first year held out"
    )
    for parser in (
        train_parser,
        add_command("score", _score, warehouse_opts, feed_opts, output_opts),
    ):
        parser.add_argument("model", choices=MODEL_SPECS)
        parser.add_argument("data", help="folder of feeds")
