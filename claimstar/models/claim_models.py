"""Three claim-level models, trained on earlier admissions and applied to later ones."""

from __future__ import annotations

from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    coalesce,
    col,
    exp,
    expm1,
    expr,
    greatest,
    least,
    lit,
    log,
    log1p,
    weekday,
    when,
    year,
)

from claimstar.functions.dates import SATURDAY
from claimstar.models.features import enrich_claims, with_missing_indicator
from claimstar.models.training import Model, ModelSpec, train
from claimstar.operators.frames import drop_nulls
from claimstar.runtime.scratch import materialize
from claimstar.sources.feeds import Feeds, read_feeds

FIRST_SCORED_YEAR = 2024
_STAY_COLUMNS = ("admit_date", "discharge_date", "length_of_stay")

# Stays of at least this many days get their own indicator, and the linear term is capped here.
_LONG_STAY_DAYS = 21


def _admission_features() -> list[Column]:
    return [
        *with_missing_indicator(col("age")),
        *with_missing_indicator(log("avg_los_days")),
    ]


def _discharge_features() -> list[Column]:
    days = expr(
        "IF(length_of_stay >= 0, length_of_stay, datediff(discharge_date, admit_date))"
    )
    stay_days = when(days >= 0, days)
    is_weekend = weekday("discharge_date") >= SATURDAY
    return [
        *_admission_features(),
        *with_missing_indicator(log1p(stay_days)),
        least(stay_days, lit(_LONG_STAY_DAYS)).cast("double"),
        when(stay_days >= _LONG_STAY_DAYS, 1.0).otherwise(0.0),
        when(is_weekend, 1.0).otherwise(0.0),
    ]


def _payment_features(before_year: int) -> list[Column]:
    """Return discharge features and a time trend, clipped so outlier dates cannot dominate it."""
    year_offset = expr(
        f"datediff(admit_date, make_date({before_year}, 1, 1)) / 365.25D"
    )
    trend = greatest(lit(-5.0), least(lit(5.0), coalesce(year_offset, lit(0.0))))
    return [*_discharge_features(), trend]


READMISSION = ModelSpec(
    name="readmission",
    claim_columns=(*_STAY_COLUMNS, "readmission_flag"),
    outcome="IF(readmission_flag IN (0, 1), readmission_flag, NULL)",
    result_columns=("label", "risk"),
    inputs=lambda _: _discharge_features(),
)
# A log-transformed target makes the effects multiplicative and limits the influence of outliers.
PAYMENT = ModelSpec(
    name="payment",
    claim_columns=(*_STAY_COLUMNS, "avg_payment"),
    outcome="IF(avg_payment > 0, avg_payment, NULL)",
    result_columns=("actual_payment", "predicted_payment"),
    inputs=_payment_features,
    scale=log,
    unscale=exp,
)
STAY = ModelSpec(
    name="stay",
    claim_columns=("admit_date", "length_of_stay"),
    outcome="IF(length_of_stay >= 0, length_of_stay, NULL)",
    result_columns=("actual_days", "predicted_days"),
    inputs=lambda _: _admission_features(),
    scale=log1p,
    unscale=expm1,
)
MODEL_SPECS = {spec.name: spec for spec in (READMISSION, PAYMENT, STAY)}


class Backtest(NamedTuple):
    model: Model
    scores: DataFrame


def backtest(spec: ModelSpec, feeds: Feeds, cutoff_year: int) -> Backtest:
    """Train a model on admissions before ``cutoff_year`` and score those from that year onward."""
    dated_claims = drop_nulls(enrich_claims(feeds, *spec.claim_columns), "admit_date")
    enriched_df = materialize(dated_claims, "described")
    model = train(spec, enriched_df, before_year=cutoff_year)
    return Backtest(
        model, model.score(enriched_df.filter(year("admit_date") >= cutoff_year))
    )


def score_claims(model: Model, feeds: Feeds) -> DataFrame:
    """Score the latest submission of every claim in the feeds."""
    enriched_df = enrich_claims(feeds, *model.spec.claim_columns)
    return model.score(materialize(enriched_df, "described"))


def readmission_risk(feeds: Feeds, cutoff_year: int = FIRST_SCORED_YEAR) -> DataFrame:
    """Predict the readmission probability, as of discharge, for each holdout claim."""
    return backtest(READMISSION, feeds, cutoff_year).scores


def predicted_payments(feeds: Feeds, cutoff_year: int = FIRST_SCORED_YEAR) -> DataFrame:
    """Predict the payment for each holdout claim without using its billed charges."""
    return backtest(PAYMENT, feeds, cutoff_year).scores


def predicted_stays(feeds: Feeds, cutoff_year: int = FIRST_SCORED_YEAR) -> DataFrame:
    """Predict each holdout claim's length of stay in days from features known at admission."""
    return backtest(STAY, feeds, cutoff_year).scores


def run_readmission_risk_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train the readmission risk model on earlier claims and score the later ones."""
    return readmission_risk(read_feeds(spark, data_dir))


def run_payment_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train and apply a payment model based on diagnosis, length of stay, payer and hospital."""
    return predicted_payments(read_feeds(spark, data_dir))


def run_stay_length_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train and apply a model that predicts length of stay at admission, for bed planning."""
    return predicted_stays(read_feeds(spark, data_dir))
