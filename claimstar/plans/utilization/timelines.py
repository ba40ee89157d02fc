"""Patient timelines: readmissions, episodes of care, overlapping stays and prior utilization.

Claims can be heavily skewed on patient ID, for example by a placeholder for unknown patients.
Claims for these hot keys are pre-aggregated by day before sorting, so the date range bounds the
size of every window partition. All other patients need a single shuffle and sort.
"""

from __future__ import annotations

from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_set,
    count,
    count_distinct,
    date_add,
    date_from_unix_date,
    date_sub,
    datediff,
    explode,
    expr,
    floor,
    greatest,
    lead,
    least,
    lit,
    sequence,
    size,
    struct,
    unix_date,
    when,
)

from claimstar.functions.money import to_cents, to_dollars
from claimstar.operators.frames import drop_nulls
from claimstar.operators.joins import fan_out_join, skew_safe_join
from claimstar.operators.skew import apply_by_key_size
from claimstar.operators.temporal import as_of_join, prune_isolated_intervals
from claimstar.runtime.scratch import materialize
from claimstar.sources.feeds import current_claims, read_source

# Range join bin size in days. Stays are compared only if they share a bin.
_BLOCK_DAYS = 16

_PATIENT_DAY_KEYS = ["patient_id", "admit_date"]


def get_current_stays(claims: DataFrame, *extra_cols: str) -> DataFrame:
    """Return each claim's latest submission if it has a patient ID and a valid date range."""
    current = current_claims(
        claims, "patient_id", "admit_date", "discharge_date", *extra_cols
    )
    return current.filter("patient_id IS NOT NULL AND discharge_date >= admit_date")


def _select_skew_profile_rows(claims: DataFrame) -> DataFrame:
    """Return rows with the same hot patient IDs as the current claims, using only a scan."""
    return drop_nulls(claims, *_PATIENT_DAY_KEYS)


def _sum_paid_cents() -> Column:
    return F.sum(to_cents("coalesce(avg_payment, 0)"))


def readmissions(claims: DataFrame, within_days: int = 30) -> DataFrame:
    """Find each stay's next admission 1 to ``within_days`` days after discharge, at any hospital.

    An admission on the day of discharge is a transfer, not a readmission. ``flag_agrees`` indicates
    whether the source readmission flag matches the result, and is null unless that flag is 0 or 1.
    """
    stays = get_current_stays(claims, "feed_pos", "readmission_flag")
    with_next_admission = as_of_join(
        stays,
        stays.select("patient_id", "admit_date", "feed_pos", "claim_id"),
        "patient_id",
        at=date_add("discharge_date", 1),
        event_order=["admit_date", "feed_pos"],
        spread_by="feed_pos",
        forward=True,
        census=_select_skew_profile_rows(claims),
    )
    gap_days = datediff("match.admit_date", "discharge_date").cast("long")
    readmitted = coalesce(gap_days <= within_days, lit(False))
    flag = col("readmission_flag")
    return with_next_admission.select(
        "claim_id",
        "patient_id",
        when(readmitted, col("match.claim_id")).alias("readmit_claim_id"),
        when(readmitted, gap_days).alias("days_to_readmit"),
        readmitted.alias("readmitted"),
        when(flag.isin(0, 1), (flag == 1) == readmitted).alias("flag_agrees"),
    )


def episodes_of_care(claims: DataFrame, max_gap_days: int = 1) -> DataFrame:
    """Merge each patient's overlapping and adjacent stays into episodes of care.

    A stay starts a new episode if it begins more than ``max_gap_days`` after all earlier stays end.
    """
    window = Window.partitionBy("patient_id").orderBy("admit_date")
    prior_end = F.max("discharge_date").over(
        window.rowsBetween(Window.unboundedPreceding, -1)
    )
    is_new_episode = coalesce(
        datediff("admit_date", prior_end) > max_gap_days, lit(True)
    )

    def add_episode_start(stays: DataFrame) -> DataFrame:
        marked = stays.withColumn(
            "episode_start", when(is_new_episode, col("admit_date"))
        )
        return marked.withColumn("episode_start", F.max("episode_start").over(window))

    def aggregate_episodes(episode_stays: DataFrame) -> DataFrame:
        return episode_stays.groupBy("patient_id", "episode_start").agg(
            F.max("discharge_date").alias("episode_end"),
            count("*").alias("stay_count"),
            count_distinct("provider_id").alias("hospital_count"),
            to_dollars(_sum_paid_cents()).alias("total_payments"),
        )

    def merge_by_stay(stays: DataFrame) -> DataFrame:
        return aggregate_episodes(add_episode_start(stays))

    def merge_by_day(stays: DataFrame) -> DataFrame:
        daily = stays.groupBy(*_PATIENT_DAY_KEYS).agg(
            F.max("discharge_date").alias("discharge_date")
        )
        starts = add_episode_start(daily).drop("discharge_date")
        episode_stays = skew_safe_join(
            stays,
            starts,
            _PATIENT_DAY_KEYS,
            "inner",
            "claim_id",
            _select_skew_profile_rows(claims),
        )
        return aggregate_episodes(episode_stays)

    stays = get_current_stays(claims, "provider_id", "avg_payment")
    return apply_by_key_size(
        stays,
        "patient_id",
        merge_by_stay,
        merge_by_day,
        census=_select_skew_profile_rows(claims),
    )


def find_overlapping_stays(claims: DataFrame) -> DataFrame:
    """Find pairs of a patient's stays at different hospitals that overlap by at least one night.

    Claims with the same patient, hospital and dates are deduplicated into one span. Only
    overlapping spans are joined back to their claims, so the cost scales with the output size.
    """
    overnight_stays = get_current_stays(claims, "provider_id", "feed_pos").filter(
        "provider_id IS NOT NULL AND discharge_date > admit_date"
    )
    night_bounds = col("admit_date"), date_sub("discharge_date", 1)
    stays = materialize(
        prune_isolated_intervals(
            overnight_stays,
            "patient_id",
            *night_bounds,
            _select_skew_profile_rows(claims),
        ).select(
            "patient_id",
            struct("admit_date", "discharge_date", "provider_id").alias("span"),
            struct("feed_pos", "claim_id", "provider_id").alias("bill"),
        ),
        "stays",
    )
    pairs = materialize(_join_overlapping_spans(stays.drop("bill")), "overlaps")
    for side in ("early", "late"):
        side_claims = stays.toDF("patient_id", side, f"{side}_bill")
        pairs = skew_safe_join(
            side_claims, pairs, ["patient_id", side], "inner", f"{side}_bill"
        )

    first = least("early_bill", "late_bill")
    second = greatest("early_bill", "late_bill")
    overlap_end = least("early.discharge_date", "late.discharge_date")
    return pairs.select(
        first["claim_id"].alias("first_claim_id"),
        second["claim_id"].alias("second_claim_id"),
        "patient_id",
        first["provider_id"].alias("first_provider_id"),
        second["provider_id"].alias("second_provider_id"),
        datediff(overlap_end, "late.admit_date").cast("long").alias("shared_nights"),
    )


def _join_overlapping_spans(spans: DataFrame) -> DataFrame:
    """Return ``patient_id, early, late`` for overlapping spans at different hospitals.

    ``late`` starts on one of the nights of ``early``. The spans are joined only on the bin that
    contains that night, so each pair appears once.
    """
    first_bin = floor(unix_date("span.admit_date") / _BLOCK_DAYS)
    last_bin = floor((unix_date("span.discharge_date") - 1) / _BLOCK_DAYS)
    start_bins = spans.select(
        "patient_id", col("span").alias("late"), first_bin.alias("block")
    )
    covered_bins = spans.distinct().select(
        "patient_id",
        col("span").alias("early"),
        explode(sequence(first_bin, last_bin)).alias("block"),
    )
    candidates = fan_out_join(
        start_bins.distinct(), covered_bins, ["patient_id", "block"], "late", start_bins
    )
    return candidates.drop("block").filter(
        "early < late AND late.admit_date < early.discharge_date"
        " AND early.provider_id != late.provider_id"
    )


def prior_utilization(claims: DataFrame, lookback_days: int = 365) -> DataFrame:
    """Compute the patient's claim count, hospital count and payments in each claim's lookback.

    Claims with the same admission date are excluded from each other's lookback window.
    ``days_since_last`` is not limited by ``lookback_days``.
    """
    current = current_claims(claims, *_PATIENT_DAY_KEYS, "provider_id", "avg_payment")
    with_lookback = apply_by_key_size(
        drop_nulls(current, *_PATIENT_DAY_KEYS).withColumn(
            "day", unix_date("admit_date")
        ),
        "patient_id",
        partial(_compute_lookback_by_claim, days=lookback_days),
        partial(
            _compute_lookback_by_day,
            days=lookback_days,
            census=_select_skew_profile_rows(claims),
        ),
        census=_select_skew_profile_rows(claims),
    )
    return with_lookback.select(
        "claim_id",
        *_PATIENT_DAY_KEYS,
        coalesce("prior_claims", lit(0)).alias("prior_claims"),
        coalesce("prior_hospitals", lit(0)).cast("long").alias("prior_hospitals"),
        to_dollars(coalesce("prior_paid", lit(0))).alias("prior_payments"),
        expr("BIGINT(day - last_day) AS days_since_last"),
    )


def _compute_lookback_by_claim(admissions: DataFrame, days: int) -> DataFrame:
    window = Window.partitionBy("patient_id").orderBy("day")
    lookback_window = window.rangeBetween(-days, -1)
    return admissions.withColumns(
        {
            "prior_claims": count("*").over(lookback_window),
            "prior_hospitals": size(collect_set("provider_id").over(lookback_window)),
            "prior_paid": _sum_paid_cents().over(lookback_window),
            "last_day": F.max("day").over(
                window.rangeBetween(Window.unboundedPreceding, -1)
            ),
        }
    )


def _compute_lookback_by_day(
    admissions: DataFrame, days: int, census: DataFrame
) -> DataFrame:
    """Compute the lookback metrics after pre-aggregating to one row per patient and day.

    A visit counts its hospital from the next day until it leaves the lookback window or a later
    visit to that hospital supersedes it. A running sum of these +1/-1 deltas gives the distinct
    hospital count.
    """
    next_visit = lead("day").over(
        Window.partitionBy("patient_id", "provider_id").orderBy("day")
    )
    daily_deltas = (
        admissions.groupBy("patient_id", "provider_id", "day")
        .agg(count("*").alias("claims"), _sum_paid_cents().alias("paid"))
        .withColumn("until", least(next_visit, col("day") + days))
        .withColumn("counted", col("provider_id").isNotNull().cast("int"))
        .selectExpr(
            "patient_id",
            "stack(2, day, claims, paid, counted, until, 0L, 0L, -counted)"
            " AS (day, claims, paid, hospitals)",
        )
        .groupBy("patient_id", "day")
        .agg(*(F.sum(name).alias(name) for name in ("claims", "paid", "hospitals")))
    )
    window = Window.partitionBy("patient_id").orderBy("day")
    lookback_window = window.rangeBetween(-days, -1)
    history_window = window.rowsBetween(Window.unboundedPreceding, -1)
    daily_metrics = daily_deltas.select(
        "patient_id",
        date_from_unix_date("day").alias("admit_date"),
        F.sum("claims").over(lookback_window).alias("prior_claims"),
        F.sum("hospitals").over(history_window).alias("prior_hospitals"),
        F.sum("paid").over(lookback_window).alias("prior_paid"),
        expr("max(IF(claims > 0, day, NULL))").over(history_window).alias("last_day"),
    )
    return skew_safe_join(
        admissions, daily_metrics, _PATIENT_DAY_KEYS, "inner", "claim_id", census
    )


def run_readmissions_within_30_days(spark: SparkSession, data_dir: str) -> DataFrame:
    """Derive 30-day readmissions from the stays and compare them with the source flags."""
    return readmissions(read_source(spark, data_dir, "claims"))


def run_episodes_of_care(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge overlapping and adjacent stays so that a transfer counts as one episode of care."""
    return episodes_of_care(read_source(spark, data_dir, "claims"))


def run_overlapping_stays(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find patients billed by two hospitals for the same nights."""
    return find_overlapping_stays(read_source(spark, data_dir, "claims"))


def run_prior_year_utilization(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the patient's admissions, hospitals and payments in the year before each claim."""
    return prior_utilization(read_source(spark, data_dir, "claims"))
