"""Score hospitals by how unusual their billing is, to decide which to review first."""

from __future__ import annotations

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    count,
    greatest,
    lit,
    log,
    log1p,
    percentile_approx,
    sqrt,
    stddev_pop,
    struct,
    when,
)

from claimstar.functions.rules import PAYERS, age_band
from claimstar.models.features import enrich_claims
from claimstar.operators.frames import drop_nulls
from claimstar.operators.joins import skew_safe_join
from claimstar.runtime.scratch import materialize
from claimstar.sources.feeds import Feeds, read_feeds

LEVELS = ("charge_level", "stay_level", "paid_share")
MIXES = {"payer_mix": "payer", "diagnosis_mix": "category"}
SIGNALS = (*LEVELS, *MIXES)

# One hospital in a thousand would exceed this score if the five signals were normally distributed.
REVIEW_THRESHOLD = 4.53

# Smoothing prior: a hospital with this many claims has its signals shrunk by half.
_PRIOR_CLAIMS = 20

# Hospitals whose absolute z-score reaches this on any signal are excluded from the covariance.
_OUTLIER_THRESHOLD = 4.0

# Interquartile range of the standard normal distribution.
_NORMAL_IQR = 1.349


def billing_anomaly_scores(feeds: Feeds) -> DataFrame:
    """Return five signals, an ``anomaly_score`` and the main signal for each hospital with claims.

    Three signals compare its charges, length of stay and share of charges paid with claims for the
    same diagnosis, age band and payer. Two measure how far its payer and diagnosis category
    distributions are from the national ones. Each is a robust z-score across hospitals. The anomaly
    score is their Mahalanobis distance, so high charges stand out more when the stays are short.
    """
    signals = materialize(_hospital_signals(_billing_rows(feeds)), "signals")
    standardised = signals.withColumns(_robust_z_scores(signals))
    main_signal = greatest(
        *(
            struct(F.abs(name).alias("size"), lit(name).alias("name"))
            for name in SIGNALS
        )
    )
    return (
        standardised.withColumn("anomaly_score", _mahalanobis(standardised))
        .join(
            feeds.current("hospitals", "hospital_name", "state"), "provider_id", "left"
        )
        .select(
            "provider_id",
            "hospital_name",
            "state",
            "total_claims",
            *SIGNALS,
            "anomaly_score",
            main_signal["name"].alias("main_signal"),
            (col("anomaly_score") > REVIEW_THRESHOLD).alias("needs_review"),
        )
    )


def _billing_rows(feeds: Feeds) -> DataFrame:
    claims = enrich_claims(feeds, "length_of_stay", "covered_charges", "avg_payment")
    payer = when(col("payer_type").isin(*PAYERS), col("payer_type")).otherwise("")
    billing_df = drop_nulls(claims, "provider_id").select(
        "claim_id",
        "provider_id",
        coalesce("diagnosis_code", lit("")).alias("diagnosis"),
        coalesce("category", lit("")).alias("category"),
        age_band(col("age"), unknown="").alias("age_group"),
        payer.alias("payer"),
        log("covered_charges").alias("charge_level"),
        log1p("length_of_stay").alias("stay_level"),
        (log("avg_payment") - log("covered_charges")).alias("paid_share"),
    )
    return materialize(billing_df, "billing")


def _hospital_signals(billing_df: DataFrame) -> DataFrame:
    case_mix_keys = ["diagnosis", "age_group", "payer"]
    baselines = billing_df.groupBy(*case_mix_keys).agg(
        *(avg(name).alias(f"usual_{name}") for name in LEVELS)
    )
    residual_exprs = (
        f"coalesce(sum({name} - usual_{name}), 0) / (count({name}) + {_PRIOR_CLAIMS}) AS {name}"
        for name in LEVELS
    )
    signals = (
        skew_safe_join(
            billing_df,
            materialize(baselines, "norms"),
            case_mix_keys,
            "inner",
            spread_by="claim_id",
        )
        .groupBy("provider_id")
        .agg(count("*").alias("total_claims"), *map(F.expr, residual_exprs))
    )
    for name, factor in MIXES.items():
        signals = signals.join(_mix_distance(billing_df, factor, name), "provider_id")
    return signals


def _mix_distance(billing_df: DataFrame, factor: str, output_col: str) -> DataFrame:
    """Return the Hellinger distance between hospital and national distributions of ``factor``.

    Each hospital's distribution is first smoothed with ``_PRIOR_CLAIMS`` pseudo-counts from the
    national one, so that a small sample does not look anomalous.
    """
    counts = materialize(billing_df.groupBy("provider_id", factor).count(), "mix")
    total_claims = counts.agg(F.sum("count")).scalar()
    national = counts.groupBy(factor).agg(F.sum("count").alias("claims"))
    national = national.select(factor, (col("claims") / total_claims).alias("share"))
    # Levels absent from a hospital have only pseudo-counts, so their overlap follows from their
    # national share.
    overlap = (
        f"(sum(sqrt(share * (count + {_PRIOR_CLAIMS} * share)))"
        f" + sqrt({_PRIOR_CLAIMS}) * (1 - sum(share))) / sqrt(sum(count) + {_PRIOR_CLAIMS})"
    )
    return (
        skew_safe_join(counts, national, [factor], "inner", spread_by="provider_id")
        .groupBy("provider_id")
        .agg(F.expr(f"sqrt(greatest(0D, 1 - {overlap})) AS {output_col}"))
    )


def _robust_z_scores(signals: DataFrame) -> dict[str, Column]:
    """Build expressions that centre each signal on its median and scale by its normalised IQR."""
    summaries = (
        struct(percentile_approx(name, [0.25, 0.5, 0.75]), stddev_pop(name))
        for name in SIGNALS
    )
    z_scores = {}
    for name, (quartiles, stddev) in zip(SIGNALS, signals.agg(*summaries).first()):
        q1, median, q3 = quartiles or (0.0, 0.0, 0.0)
        scales = ((q3 - q1) / _NORMAL_IQR, stddev or 0.0, 1.0)
        z_scores[name] = (col(name) - median) / next(
            scale for scale in scales if scale > 1e-6
        )
    return z_scores


def _mahalanobis(standardised: DataFrame) -> Column:
    inliers = standardised.filter(greatest(*map(F.abs, SIGNALS)) < _OUTLIER_THRESHOLD)
    moment_exprs = (f"coalesce(avg({x} * {y}), 0)" for x in SIGNALS for y in SIGNALS)
    moments = np.reshape(
        inliers.selectExpr(*moment_exprs).first(), (len(SIGNALS), len(SIGNALS))
    )
    # Shrinking toward the identity keeps the matrix invertible when there are few hospitals.
    whitening = np.linalg.inv(
        np.linalg.cholesky(0.9 * moments + 0.1 * np.eye(len(SIGNALS)))
    )
    whitened_exprs = (
        " + ".join(f"{weight!r}D * {name}" for weight, name in zip(weights, SIGNALS))
        for weights in whitening.tolist()
    )
    return sqrt(F.expr(" + ".join(f"pow({expr}, 2)" for expr in whitened_exprs)))


def run_billing_anomaly_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each hospital's anomaly score from its charges, stays, payers and diagnoses."""
    return billing_anomaly_scores(read_feeds(spark, data_dir))
