"""Forecast monthly admissions per state, one year ahead.

All history is used, with weights that decay smoothly with age. Growth is estimated from
year-over-year pairs of months. Pairs with very different counts are down-weighted, because they
reflect changes in feed coverage more than growth.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    coalesce,
    col,
    exp,
    expr,
    lit,
    log,
    posexplode,
    zip_with,
)

from claimstar.functions.dates import month_number_to_date, month_number
from claimstar.operators.frames import create_local_dataframe, drop_nulls
from claimstar.runtime.scratch import materialize, materialize_with_metric
from claimstar.schemas import DOUBLE, LONG, columns
from claimstar.sources.feeds import Feeds, read_feeds

FORECAST_YEAR = 2024

# Age at which a month's weight decays to 1/e of the latest month's weight.
_MEMORY_MONTHS = 24

# Shrink growth toward zero with a pseudo-count: this many claims plus this share of the total.
_STEADY_CLAIMS = 10
_STEADY_SHARE = 0.001

_WEIGHTS_SCHEMA = columns(
    month=LONG, recency=DOUBLE, as_later=DOUBLE, as_earlier=DOUBLE
)


def _count_similarity(
    earlier: np.ndarray | Column, later: np.ndarray | Column
) -> np.ndarray | Column:
    """Return 1 for equal counts, about 0.8 for a 2x change, 0.1 for 10x and 0 if one is zero."""
    return (4 * earlier * later / (earlier + later) ** 2) ** 2


class _NationalSeries:
    """Historical monthly claim counts, indexed so that January of the forecast year is month 0."""

    def __init__(self, counts: dict[int, int]):
        self.months = np.array(sorted(counts), dtype=np.int64)
        self.claims = np.array([counts[month] for month in self.months], dtype=float)
        latest_month = max(counts, default=-1)
        # If the history ends early, extrapolate by one year rather than across the whole gap.
        self.recent_months = self.months + (-1 - latest_month) // 12 * 12
        self.log_recency = -(((latest_month - self.months) / _MEMORY_MONTHS) ** 2)
        recency = np.exp(self.log_recency)
        prior_year_claims = np.array(
            [counts.get(month - 12, 0) for month in self.months]
        )
        self.pair_weights = recency * _count_similarity(prior_year_claims, self.claims)
        pseudo_count = _STEADY_CLAIMS + _STEADY_SHARE * recency @ self.claims
        later = self.pair_weights @ self.claims
        earlier = self.pair_weights @ prior_year_claims
        self.growth = float(np.log((later + pseudo_count) / (earlier + pseudo_count)))

    def forecast(self) -> list[float]:
        """Forecast each month from its growth-adjusted history, weighted by volume and recency."""
        years, month_of_year = np.divmod(self.recent_months, 12)
        weighted_projections = (
            np.exp(self.log_recency - self.growth * years) * self.claims**2
        )
        weights = np.bincount(month_of_year, np.exp(self.log_recency) * self.claims, 12)
        return (
            np.bincount(month_of_year, weighted_projections, 12) / (weights + 1)
        ).tolist()

    def weights(self) -> list[tuple]:
        """Return each month's recency weight and its pair weights as the later and earlier month."""
        pair_weights = dict(zip(self.months.tolist(), self.pair_weights.tolist()))
        recency = np.exp(self.log_recency).tolist()
        return [
            (m, weight, pair_weights[m], pair_weights.get(m + 12, 0.0))
            for m, weight in zip(pair_weights, recency)
        ]

    def exposure(self, drift: Column) -> Column:
        """Sum the weighted past claims implied by a yearly ``drift`` and a month-0 share of 1."""
        log_weights = lit((self.log_recency + np.log(self.claims)).tolist()).cast(
            "array<double>"
        )
        years = lit((self.recent_months / 12).tolist()).cast("array<double>")
        terms = zip_with(
            log_weights, years, lambda weight, year: exp(weight + drift * year)
        )
        return aggregate(terms, lit(0.0), lambda acc, term: acc + term)


def _state_trends(counts: DataFrame, national_series: _NationalSeries) -> DataFrame:
    """Estimate each state's ``share`` of national claims at month 0 and its yearly ``drift``.

    Drift is shrunk using a random-effects estimate of the between-state variance (DerSimonian and
    Laird, 1986), so small states follow the national trend and large ones keep their own.
    """
    weights = create_local_dataframe(
        counts.sparkSession, national_series.weights(), _WEIGHTS_SCHEMA
    )
    earlier, later = col("earlier"), col("later")
    state_stats, variance = materialize_with_metric(
        counts.join(weights, "month")
        .groupBy("state")
        .agg(
            expr("sum(claims * recency) AS recent"),
            expr("sum(claims * as_earlier) + 0.5 AS earlier"),
            expr("sum(claims * as_later) + 0.5 AS later"),
        )
        .withColumn("own", log(later / earlier) - national_series.growth)
        .withColumn(
            "trust", _count_similarity(earlier, later) / (1 / earlier + 1 / later)
        ),
        expr(
            "greatest(0, (sum(trust * own * own) - count(*) + 1)"
            " / (sum(trust) - sum(trust * trust) / sum(trust) + 1))"
        ),
        "trends",
    )
    drift = col("own") * variance / (variance + 1 / col("trust"))
    trends = state_stats.withColumn("drift", drift)
    share = col("recent") / national_series.exposure(col("drift"))
    return trends.select("state", "drift", share.alias("share"))


def claim_volume_forecast(feeds: Feeds, year: int = FORECAST_YEAR) -> DataFrame:
    """Forecast each state's monthly admissions in ``year`` from prior years, alongside actuals.

    State-level monthly counts are mostly noise, so seasonality and the common trend are estimated
    from the national series. Each state gets a share of that forecast, with its own trend.
    """
    start_month = year * 12
    states = drop_nulls(feeds.current("hospitals", "state"), "state")
    counts = materialize(
        drop_nulls(feeds.claims, "admit_date")
        .groupBy(
            "provider_id", (month_number("admit_date") - start_month).alias("month")
        )
        .count()
        .join(states, "provider_id")
        .groupBy("state", "month")
        .agg(F.sum("count").alias("claims")),
        "admissions",
    )
    national_series = _NationalSeries(
        dict(counts.filter("month < 0").groupBy("month").sum("claims").collect())
    )
    return (
        _state_trends(counts, national_series)
        .select(
            "*", posexplode(lit(national_series.forecast())).alias("month", "national")
        )
        .join(counts, ["state", "month"], "left")
        .select(
            "state",
            month_number_to_date(col("month") + start_month).alias("admit_month"),
            coalesce("claims", lit(0)).alias("actual_claims"),
            expr("national * share * exp(drift * month / 12) AS forecast_claims"),
        )
    )


def run_claim_volume_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forecast each state's monthly admissions one year ahead, alongside the actual counts."""
    return claim_volume_forecast(read_feeds(spark, data_dir))
