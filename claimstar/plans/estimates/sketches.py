"""Approximate distinct counts, quantiles and heavy hitters using single-pass, bounded sketches."""

from __future__ import annotations

import math
from fractions import Fraction

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    expr,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    lit,
    percentile_approx,
    xxhash64,
)
from pyspark.sql.types import BinaryType

from claimstar.functions.dates import month_start
from claimstar.operators.frames import drop_nulls
from claimstar.operators.joins import skew_safe_join
from claimstar.schemas import DATE, LONG, STRING, Table, columns
from claimstar.sources.feeds import Feeds, read_feeds, read_source
from claimstar.warehouse.loads import truncate_and_load
from claimstar.warehouse.store import Warehouse

PATIENT_SKETCHES = Table(
    "patient_sketches",
    columns(state=STRING, admit_month=DATE, total_claims=LONG, patients=BinaryType()),
)

# 2**14 HyperLogLog registers take at most 16 KB and have a standard error of 0.8%.
_HLL_PRECISION = 14

# The relative rank error of a quantile is at most 1 / accuracy.
_QUANTILE_ACCURACY = 2000

# Per-task frequent-item sketches are pre-merged in this many groups, so no task merges them all.
_MERGE_GROUPS = 256


def build_monthly_patient_sketches(feeds: Feeds) -> DataFrame:
    """Build a claim count and mergeable patient sketch per hospital state and admission month."""
    claims = drop_nulls(feeds.claims, "patient_id", "admit_date")
    return (
        skew_safe_join(
            claims, feeds.current("hospitals", "state"), ["provider_id"], "inner"
        )
        .groupBy("state", month_start("admit_date").alias("admit_month"))
        .agg(
            count("*").alias("total_claims"),
            # Hash the id first, because the HLL sketch ignores empty strings.
            hll_sketch_agg(xxhash64("patient_id"), _HLL_PRECISION).alias("patients"),
        )
    )


def estimate_distinct_patients(sketches: DataFrame) -> DataFrame:
    """Merge monthly sketches to estimate distinct patients per state by month, year and overall."""
    period_expr = (
        "explode(array(printf('%04d-%02d', year(admit_month), month(admit_month)),"
        " printf('%04d', year(admit_month)), 'all')) AS period"
    )
    return (
        sketches.selectExpr("*", period_expr)
        .groupBy("state", "period")
        .agg(
            F.sum("total_claims").alias("total_claims"),
            hll_sketch_estimate(hll_union_agg("patients")).alias("approx_patients"),
        )
    )


def estimate_payment_quantiles(claims: DataFrame) -> DataFrame:
    """Estimate the median, 90th and 99th percentile payment per diagnosis and payer."""
    quantiles = {"p50": 0.5, "p90": 0.9, "p99": 0.99}
    estimates = percentile_approx(
        "avg_payment", list(quantiles.values()), _QUANTILE_ACCURACY
    )
    return (
        drop_nulls(claims, "avg_payment")
        .groupBy("diagnosis_code", "payer_type")
        .agg(count("*").alias("paid_claims"), estimates.alias("estimates"))
        .withColumns(
            {name: col("estimates")[index] for index, name in enumerate(quantiles)}
        )
        .drop("estimates")
    )


def find_heavy_billers(
    claims: DataFrame, min_share: Fraction = Fraction(1, 1000)
) -> DataFrame:
    """Find every hospital and diagnosis pair with at least ``min_share`` of all claims.

    Counts come from a frequent-items sketch, so the pairs are never shuffled. The sketch never
    undercounts, and overcounts by less than ``min_share / 2`` of all claims. False positives are
    possible, but no pair with a true share below ``min_share / 2`` is returned.
    """
    max_tracked = math.ceil(8 / min_share)
    top_k = math.ceil(2 / min_share)
    sketch = (
        drop_nulls(claims, "provider_id", "diagnosis_code")
        .selectExpr(
            f"spark_partition_id() % {_MERGE_GROUPS} AS merge_group",
            "concat(provider_id, ' ', diagnosis_code) AS pair",
        )
        .groupBy("merge_group")
        .agg(
            expr(f"approx_top_k_accumulate(pair, {max_tracked}) AS pairs"),
            count("*").alias("n"),
        )
        # Group by a constant so that empty input yields no rows instead of an empty sketch.
        .groupBy(lit("all"))
        .agg(
            expr(f"approx_top_k_combine(pairs, {max_tracked}) AS pairs"),
            F.sum("n").alias("n"),
        )
    )
    return (
        sketch.selectExpr(f"inline(approx_top_k_estimate(pairs, {top_k}))", "n")
        .filter(f"count * {min_share.denominator} >= n * {min_share.numerator}")
        .selectExpr(
            "BIGINT(substring_index(item, ' ', 1)) AS provider_id",
            "substring(item, instr(item, ' ') + 1) AS diagnosis_code",
            "count AS approx_claims",
            "n AS all_claims",
        )
    )


def run_approx_distinct_patients(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store monthly patient sketches per state, and estimate distinct patients from them."""
    warehouse = Warehouse.scratch(spark)
    sketches = build_monthly_patient_sketches(read_feeds(spark, data_dir))
    truncate_and_load(warehouse, PATIENT_SKETCHES, sketches)
    return estimate_distinct_patients(warehouse.read(PATIENT_SKETCHES))


def run_approx_payment_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate payment quantiles per diagnosis and payer, as national benchmarks."""
    return estimate_payment_quantiles(read_source(spark, data_dir, "claims"))


def run_approx_heavy_billers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the hospital and diagnosis pairs that account for the most claims."""
    return find_heavy_billers(read_source(spark, data_dir, "claims"))
