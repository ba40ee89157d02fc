"""Patient insurance coverage, as an SCD Type 2 history and as of each admission date."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count_if,
    desc,
    expr,
    isnull,
    lag,
    last,
    lead,
    lit,
    row_number,
    struct,
    when,
)

from claimstar.operators.frames import drop_nulls
from claimstar.operators.latest import latest
from claimstar.operators.numbering import add_range_bucket
from claimstar.operators.skew import apply_by_key_size
from claimstar.operators.temporal import as_of_join
from claimstar.schemas import BOOLEAN, LONG, STRING, TIMESTAMP, Table, columns
from claimstar.sources.feeds import UPDATE_ORDER, read_source
from claimstar.warehouse.loads import truncate_and_load
from claimstar.warehouse.store import Warehouse

COVERAGE_HISTORY = Table(
    "patient_coverage_history",
    columns(
        patient_id=STRING,
        version_no=LONG,
        insurance_type=STRING,
        state=STRING,
        valid_from=TIMESTAMP,
        valid_to=TIMESTAMP,
        is_current=BOOLEAN,
    ),
    required=("patient_id", "version_no", "is_current"),
)

_COVERAGE_COLUMNS = ["insurance_type", "state"]

# Sentinel day number for feed rows, which take effect before any update or admission.
_MIN_DAY = -(2**31)


def _build_change_log(patients: DataFrame, updates: DataFrame) -> DataFrame:
    """Union feed rows and updates, adding ``day``. Feed rows have no timestamp and sort first."""
    feed_rows = patients.withColumnRenamed("feed_pos", "update_id")
    return (
        drop_nulls(
            updates.unionByName(feed_rows, allowMissingColumns=True), "patient_id"
        )
        .select("patient_id", *UPDATE_ORDER, "insurance_type", "state")
        .withColumn(
            "day", expr(f"coalesce(unix_date(CAST(updated_at AS DATE)), {_MIN_DAY})")
        )
    )


def coverage_history(patients: DataFrame, updates: DataFrame) -> DataFrame:
    """Return one version per actual change to a patient's insurance or home state, without gaps."""
    versions = apply_by_key_size(
        _build_change_log(patients, updates),
        "patient_id",
        _build_versions,
        _build_versions_by_range,
    )
    return versions.withColumn("is_current", isnull("valid_to"))


def _latest_per_timestamp(change_log: DataFrame) -> DataFrame:
    """Deduplicate to the latest record for each patient and timestamp."""
    return latest(
        change_log, ["patient_id", "updated_at"], ["update_id"], _COVERAGE_COLUMNS
    )


def _flag_changes(records: DataFrame, window: WindowSpec) -> DataFrame:
    """Add ``changed``: whether coverage differs from the previous row, or null on the first row."""
    return records.withColumn("coverage", struct(*_COVERAGE_COLUMNS)).withColumn(
        "changed", col("coverage") != lag("coverage").over(window)
    )


def _number_versions(
    changes: DataFrame, window: WindowSpec, offset: Column, default_end: Column
) -> DataFrame:
    return changes.select(
        "patient_id",
        (offset + row_number().over(window)).cast("long").alias("version_no"),
        *_COVERAGE_COLUMNS,
        col("updated_at").alias("valid_from"),
        coalesce(lead("updated_at").over(window), default_end).alias("valid_to"),
    )


def _build_versions(change_log: DataFrame) -> DataFrame:
    window = Window.partitionBy("patient_id").orderBy("updated_at")
    candidates = _flag_changes(_latest_per_timestamp(change_log), window)
    return _number_versions(
        candidates.filter("changed IS NOT FALSE"), window, lit(0), lit(None)
    )


def _build_versions_by_range(change_log: DataFrame) -> DataFrame:
    """Build versions for skewed patient ids, split into time ranges that each fit in a task."""
    partition_cols = ["patient_id", "range"]
    window = Window.partitionBy(*partition_cols).orderBy("updated_at")
    bucketed = add_range_bucket(
        _latest_per_timestamp(change_log), ["patient_id", "updated_at"], "range"
    )
    candidates = _flag_changes(bucketed, window)
    changes = candidates.join(_range_summaries(candidates), partition_cols).filter(
        "coalesce(changed, opens)"
    )
    return _number_versions(
        changes, window, col("earlier_versions"), col("next_change")
    )


def _range_summaries(candidates: DataFrame) -> DataFrame:
    """Compute the boundary state that each range needs from the patient's other ranges.

    This is whether the range's first candidate starts a new version (``opens``), how many versions
    started in earlier ranges, and when the first version in a later range starts.
    """
    ranges = candidates.groupBy("patient_id", "range").agg(
        F.min(struct("updated_at", "coverage")).alias("first"),
        F.max(struct("updated_at", "coverage")).alias("last"),
        count_if("changed").alias("changes"),
        F.min(when(col("changed"), col("updated_at"))).alias("first_change"),
    )
    patient_window = Window.partitionBy("patient_id")
    preceding = patient_window.orderBy("range").rowsBetween(
        Window.unboundedPreceding, -1
    )
    following = patient_window.orderBy(desc("range")).rowsBetween(
        Window.unboundedPreceding, -1
    )
    prev_coverage = last("last.coverage").over(preceding)
    return ranges.withColumn(
        "opens", ~col("first.coverage").eqNullSafe(prev_coverage)
    ).select(
        "patient_id",
        "range",
        "opens",
        coalesce(expr("sum(changes + INT(opens))").over(preceding), lit(0)).alias(
            "earlier_versions"
        ),
        expr("min(IF(opens, first.updated_at, first_change))")
        .over(following)
        .alias("next_change"),
    )


def store_coverage_history(
    warehouse: Warehouse, patients: DataFrame, updates: DataFrame
) -> int:
    """Rebuild the stored history from the full log, so that late updates are ordered correctly."""
    return truncate_and_load(
        warehouse, COVERAGE_HISTORY, coverage_history(patients, updates)
    )


def coverage_at_admission(
    claims: DataFrame, patients: DataFrame, updates: DataFrame
) -> DataFrame:
    """Return the insurance of each claim's patient as of the end of the admission day.

    ``basis`` indicates whether it comes from an update or the patient feed, or is unknown.
    """
    matched = as_of_join(
        claims.select("feed_pos", "claim_id", "patient_id", "admit_date", "payer_type"),
        _build_change_log(patients, updates).drop("state"),
        "patient_id",
        at=expr(f"coalesce(unix_date(admit_date), {_MIN_DAY})"),
        event_order=["day", *UPDATE_ORDER],
        spread_by="feed_pos",
    )
    basis = when(isnull("match"), "none").when(col("match.day") == _MIN_DAY, "feed")
    return matched.select(
        "feed_pos",
        "claim_id",
        "match.insurance_type",
        basis.otherwise("update").alias("basis"),
        expr("payer_type = match.insurance_type").alias("payer_matches"),
    )


def run_patient_coverage_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store an SCD Type 2 history of each patient's insurance and home state."""
    warehouse = Warehouse.scratch(spark)
    sources = (
        read_source(spark, data_dir, name) for name in ("patients", "patient_updates")
    )
    store_coverage_history(warehouse, *sources)
    return warehouse.read(COVERAGE_HISTORY)


def run_coverage_at_admission(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find each patient's insurance at admission, and whether it matches the claim's payer."""
    source_names = ("claims", "patients", "patient_updates")
    return coverage_at_admission(
        *(read_source(spark, data_dir, name) for name in source_names)
    )
