"""Post-load reconciliation of the stored star schema against the source feeds."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, expr, lit
from pyspark.sql.types import StructField

from claimstar.functions.money import to_cents
from claimstar.operators.frames import create_local_dataframe, union_all
from claimstar.plans.reports.standard import (
    payer_summary,
    readmission_summary,
    state_payment_ranking,
)
from claimstar.schemas import (
    DIM_DATE,
    DIM_DIAGNOSES,
    DIM_HOSPITALS,
    DIM_PATIENTS,
    FEED_BY_TABLE,
    STAR_TABLES,
    Table,
)
from claimstar.sources.feeds import Feeds, read_feeds
from claimstar.warehouse.refresh import refresh
from claimstar.warehouse.star import Star, build_calendar
from claimstar.warehouse.store import Warehouse

_ROW_CHECKS = {
    DIM_HOSPITALS: "hospital_rows",
    DIM_PATIENTS: "patient_rows",
    DIM_DIAGNOSES: "diagnosis_rows",
    DIM_DATE: "date_rows",
}
_COVERAGE_CHECKS = {
    "state_report_claims": state_payment_ranking,
    "diagnosis_report_claims": readmission_summary,
    "payer_report_claims": payer_summary,
}


def count_schema_differences(warehouse: Warehouse) -> dict[str, int]:
    """Count mismatched column positions for each star table with schema drift."""
    differences = {}
    for table in STAR_TABLES:
        expected_dtypes = [
            (column.name, column.dataType.simpleString()) for column in table.schema
        ]
        actual_dtypes = warehouse.namespace.table(table).dtypes
        match_count = sum(
            expected == actual
            for expected, actual in zip(expected_dtypes, actual_dtypes)
        )
        if (
            mismatch_count := max(len(expected_dtypes), len(actual_dtypes))
            - match_count
        ):
            differences[table.name] = mismatch_count
    return differences


def _conform_to_schema(df: DataFrame, table: Table) -> DataFrame:
    """Select and cast the declared columns of ``table``.

    Missing columns and failed casts become null, so that the other checks can still run.
    """

    def conform_column(column: StructField) -> Column:
        source_col = col(column.name) if column.name in df.columns else lit(None)
        return source_col.try_cast(column.dataType).alias(column.name)

    return df.select(*map(conform_column, table.schema))


def _compute_check_values(df: DataFrame, measures: Mapping[str, Column]) -> DataFrame:
    """Aggregate ``measures`` in one pass into ``check_name, value`` rows, with nulls as 0."""
    totals = (
        coalesce(measure, lit(0)).alias(name) for name, measure in measures.items()
    )
    return df.agg(*totals).unpivot([], list(measures), "check_name", "value")


def _claim_measures() -> dict[str, Column]:
    return {
        "claim_rows": F.count("*"),
        "payment_cents": F.sum(to_cents("avg_payment")),
        "charge_cents": F.sum(to_cents("covered_charges")),
    }


def _compute_feed_metrics(feeds: Feeds) -> DataFrame:
    coverage_measures = dict.fromkeys(_COVERAGE_CHECKS, F.count("*"))
    metrics = [
        _compute_check_values(feeds.claims, _claim_measures() | coverage_measures)
    ]
    for table, check in _ROW_CHECKS.items():
        source_df = (
            build_calendar(feeds.claims)
            if table is DIM_DATE
            else feeds[FEED_BY_TABLE[table]]
        )
        metrics.append(_compute_check_values(source_df, {check: F.count("*")}))
    return union_all(metrics).toDF("check_name", "feed_value")


def _compute_star_metrics(star: Star) -> DataFrame:
    metrics = [_compute_check_values(star.fact, _claim_measures())]
    for table, check in _ROW_CHECKS.items():
        metrics.append(_compute_check_values(star.table(table), {check: F.count("*")}))
    for check, report in _COVERAGE_CHECKS.items():
        metrics.append(
            _compute_check_values(report(star), {check: F.sum("total_claims")})
        )
    return union_all(metrics).toDF("check_name", "star_value")


def validate_load(spark: SparkSession, namespace: str, feeds: Feeds) -> DataFrame:
    """Reconcile row counts, monetary totals and summary report coverage against the feeds.

    Failed checks are returned as rows rather than raised. A table whose column names, order or
    types differ from its declared schema adds a failed ``<table>_schema`` row with the number of
    mismatched column positions.
    """
    warehouse = Warehouse(spark, namespace)
    stored_star = warehouse.star()
    star = Star(lambda table: _conform_to_schema(stored_star.table(table), table))
    metrics = _compute_feed_metrics(feeds).join(
        _compute_star_metrics(star), "check_name"
    )
    drift_rows = [
        (f"{name}_schema", 0, count)
        for name, count in count_schema_differences(warehouse).items()
    ]
    checks = metrics.union(create_local_dataframe(spark, drift_rows, metrics.schema))
    return checks.withColumn("passed", expr("feed_value = star_value"))


def run_post_load_validation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the star, then verify its schemas, counts, totals and summaries against the feeds."""
    warehouse = Warehouse.scratch(spark)
    feeds = read_feeds(spark, data_dir)
    refresh(warehouse, feeds)
    return validate_load(spark, warehouse.namespace.name, feeds)
