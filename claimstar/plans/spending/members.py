"""Per member per month (PMPM) spending and admissions, including members with no claims."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_contains,
    coalesce,
    col,
    collect_set,
    count,
    date_sub,
    explode,
    expr,
    isnull,
    last,
    lit,
    struct,
)

from claimstar.functions.dates import month_number_to_date, month_number
from claimstar.functions.money import as_amount, money_sum
from claimstar.operators.frames import drop_nulls
from claimstar.operators.latest import latest
from claimstar.runtime.scratch import materialize, materialize_with_metric
from claimstar.sources.feeds import UPDATE_ORDER, current_claims, read_source

# Sentinel effective month for patient feed rows, which sorts before any update or admission.
_MIN_EFFECTIVE_MONTH = -(2**31)


def _build_cohort_history(patients: DataFrame, updates: DataFrame) -> DataFrame:
    """Return each patient's ``cohort`` history by effective ``month``, as of its first day."""
    baseline = patients.withColumnRenamed("feed_pos", "update_id")
    effective_month = month_number(date_sub(col("updated_at").cast("date"), 1)) + 1
    versions = drop_nulls(
        updates.unionByName(baseline, allowMissingColumns=True), "patient_id"
    )
    dated_versions = versions.withColumns(
        {
            "month": coalesce(effective_month, lit(_MIN_EFFECTIVE_MONTH)),
            "cohort": struct("state", "insurance_type"),
        }
    )
    return latest(dated_versions, ["patient_id", "month"], UPDATE_ORDER, ["cohort"])


def member_month_costs(
    claims: DataFrame, patients: DataFrame, updates: DataFrame
) -> DataFrame:
    """Aggregate members, claims and payments by admission month, patient state and insurance type.

    A patient's cohort comes from the record in effect on the first day of the month. Member counts
    are a running sum of cohort entries and exits, which avoids cross joining members with months.
    """
    admissions = current_claims(claims, "patient_id", "admit_date", "avg_payment")
    monthly_spend, months = materialize_with_metric(
        drop_nulls(admissions, "admit_date")
        .groupBy("patient_id", month_number("admit_date").alias("month"))
        .agg(count("*").alias("claims"), money_sum("avg_payment").alias("paid")),
        collect_set("month"),
        "member-months",
    )
    timeline = _build_cohort_history(patients, updates).unionByName(
        drop_nulls(monthly_spend, "patient_id"), allowMissingColumns=True
    )
    patient_window = Window.partitionBy("patient_id").orderBy("month", isnull("cohort"))
    last_cohort = last("cohort", ignorenulls=True)
    deltas_expr = (
        "stack(2, cohort, 1, NULL, NULL, held, -INT(cohort IS NOT NULL), claims, paid)"
    )
    cohort_deltas = materialize(
        timeline.withColumn(
            "held",
            last_cohort.over(patient_window.rowsBetween(Window.unboundedPreceding, -1)),
        )
        .selectExpr("month", f"{deltas_expr} AS (cohort, joined, claims, paid)")
        .filter("cohort IS NOT NULL")
        .groupBy("cohort", "month")
        .agg(
            count("claims").alias("admitted"),
            *(F.sum(name).alias(name) for name in ("joined", "claims", "paid")),
        ),
        "cohorts",
    )

    report_months = lit(sorted(months)).cast("array<bigint>")
    spine = (
        cohort_deltas.select("cohort")
        .distinct()
        .withColumn("month", explode(report_months))
    )
    return (
        spine.join(cohort_deltas, ["cohort", "month"], "full")
        .withColumn(
            "members",
            F.sum("joined").over(Window.partitionBy("cohort").orderBy("month")),
        )
        .filter((col("members") > 0) & array_contains(report_months, col("month")))
        .select(
            month_number_to_date(col("month")).alias("admit_month"),
            "cohort.*",
            "members",
            expr("coalesce(admitted, 0) AS admitted_members"),
            expr("coalesce(claims, 0) AS total_claims"),
            as_amount(col("paid")).alias("total_payments"),
        )
        .selectExpr(
            "*",
            "total_payments / members AS payment_per_member",
            "1000 * total_claims / members AS claims_per_1000",
        )
    )


def run_member_month_costs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report payments per member and admissions per thousand, by month, state and insurance."""
    sources = ("claims", "patients", "patient_updates")
    return member_month_costs(
        *(read_source(spark, data_dir, source) for source in sources)
    )
