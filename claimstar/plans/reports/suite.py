"""Run the ten standard reports against a persisted star schema and publish each result."""

from __future__ import annotations

from collections.abc import Callable
from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, lit, when

from claimstar.operators.frames import union_all
from claimstar.plans.reports import measures, standard
from claimstar.runtime.scratch import new_scratch_path, scratch_scope
from claimstar.runtime.session import map_concurrently
from claimstar.schemas import FACT_CLAIMS
from claimstar.sources.exports import export
from claimstar.sources.feeds import read_feeds
from claimstar.warehouse.refresh import refresh
from claimstar.warehouse.star import Star
from claimstar.warehouse.store import Warehouse

STANDARD_REPORTS = (
    standard.table_row_counts,
    standard.payments_by_state,
    standard.top_hospitals,
    standard.payments_by_diagnosis,
    standard.payer_mix,
    standard.monthly_trend,
    standard.readmission_by_diagnosis,
    standard.benchmark_by_state,
    standard.age_insurance_profile,
    standard.efficient_hospitals,
)
# Summaries for spot-checking a load. These are not published.
SUMMARIES = (
    standard.state_payment_ranking,
    standard.readmission_summary,
    standard.payer_summary,
)


def _with_shared_aggregates(star: Star) -> Star:
    """Pre-aggregate the fact once by hospital (for four reports) and by diagnosis (for two)."""
    common_measures = [
        measures.claim_count(),
        measures.mean_payment(),
        measures.mean_stay(),
    ]
    rollup_specs = {
        ("hospital_key", "compared_to_national"): common_measures,
        ("diagnosis_key",): [*common_measures, measures.readmission_rate()],
    }
    return measures.PreAggregatedStar(star, rollup_specs)


def _claim_count_column(report_df: DataFrame) -> Column:
    if "tbl" in report_df.columns:
        return when(col("tbl") == FACT_CLAIMS.name, col("rows"))
    return col("claim_count" if "claim_count" in report_df.columns else "total_claims")


def publish_reports(spark: SparkSession, namespace: str, output_dir: str) -> DataFrame:
    """Write each report to ``<output_dir>/<report>`` as Parquet, overwriting previous output.

    All ten reports read the same warehouse snapshot. Returns each report's row count and the number
    of claims it covers, computed from the published files.
    """

    def publish(star: Star, report_fn: Callable[[Star], DataFrame]) -> DataFrame:
        report_df = report_fn(star)
        output_path = f"{output_dir}/{report_fn.__name__}"
        export(report_df, output_path, "parquet")
        published_df = spark.read.schema(report_df.schema).parquet(output_path)
        return published_df.agg(
            lit(report_fn.__name__).alias("report"),
            count("*").alias("result_rows"),
            coalesce(F.sum(_claim_count_column(published_df)), lit(0)).alias(
                "claims_covered"
            ),
        )

    with scratch_scope():
        star = _with_shared_aggregates(Warehouse(spark, namespace).star())
        return union_all(
            map_concurrently(spark, partial(publish, star), STANDARD_REPORTS)
        )


def run_report_suite(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the star schema, publish the ten standard reports and summarize the output."""
    warehouse = Warehouse.scratch(spark)
    refresh(warehouse, read_feeds(spark, data_dir))
    return publish_reports(
        spark, warehouse.namespace.name, new_scratch_path(spark, "reports")
    )
