"""Feature engineering: join claims to their dimensions and target-encode categorical columns."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, expr, lit

from claimstar.operators.frames import drop_nulls
from claimstar.operators.joins import skew_safe_join
from claimstar.operators.skew import SkewProfile
from claimstar.runtime.scratch import materialize
from claimstar.schemas import NATURAL_KEY_BY_FEED
from claimstar.sources.feeds import Feeds, current_claims

# Columns that the models use from each dimension feed.
_DIMENSION_ATTRIBUTES = {
    "patients": ["age"],
    "hospitals": ["hospital_type"],
    "diagnoses": ["category", "avg_los_days"],
}

# Smoothing prior: a level with this many training rows has its effect shrunk by half.
_PRIOR_ROWS = 20


def enrich_claims(feeds: Feeds, *claim_columns: str) -> DataFrame:
    """Join each claim's latest submission to its patient, hospital and diagnosis attributes.

    Claims with an unmatched join key are kept, with null attributes.
    """
    join_keys = [NATURAL_KEY_BY_FEED[feed] for feed in _DIMENSION_ATTRIBUTES]
    claims = current_claims(feeds.claims, *join_keys, "payer_type", *claim_columns)
    skew_profile = SkewProfile(feeds.claims, join_keys)
    for feed, attributes in _DIMENSION_ATTRIBUTES.items():
        dimension = feeds.current(feed, *attributes)
        claims = skew_safe_join(
            claims,
            dimension,
            [NATURAL_KEY_BY_FEED[feed]],
            "left",
            "claim_id",
            skew_profile,
        )
    valid_age = expr("IF(age BETWEEN 0 AND 115, age, NULL)")
    return claims.drop("patient_id").withColumn("age", valid_age)


def with_missing_indicator(value: Column) -> list[Column]:
    """Return two non-null features: the value with nulls imputed as 0, and a missing indicator."""
    return [coalesce(value.cast("double"), lit(0.0)), value.isNull().cast("double")]


def fit_target_encodings(
    train_df: DataFrame, factors: Sequence[str], residual: Column
) -> tuple[DataFrame, dict[str, DataFrame]]:
    """Return the training rows with ``<factor>_effect`` columns, and a lookup table per factor.

    ``residual`` is the centred target. A level's effect is its mean residual after subtracting
    earlier factors, shrunk toward 0. Training rows use leave-one-out encoding to prevent target
    leakage on rare levels. The effects stay in DataFrames, so factors can have any cardinality.
    """
    encoded = train_df.withColumn("_left", residual)
    effects = {}
    leave_one_out = expr(f"coalesce((_total - _left) / (_rows - 1 + {_PRIOR_ROWS}), 0)")
    for factor in factors:
        level_stats = materialize(
            drop_nulls(encoded, factor)
            .groupBy(factor)
            .agg(F.sum("_left").alias("_total"), count("*").alias("_rows")),
            "levels",
        )
        effects[factor] = level_stats.selectExpr(
            factor, f"_total / (_rows + {_PRIOR_ROWS}) AS effect"
        )
        encoded = (
            skew_safe_join(
                encoded, level_stats, [factor], spread_by="claim_id", census=train_df
            )
            .withColumns(
                {
                    f"{factor}_effect": leave_one_out,
                    "_left": col("_left") - leave_one_out,
                }
            )
            .drop("_total", "_rows")
        )
    return encoded.drop("_left"), effects


def apply_target_encodings(
    df: DataFrame, effects: Mapping[str, DataFrame]
) -> DataFrame:
    """Add each fitted ``<factor>_effect`` to new rows, using 0 for null or unseen levels."""
    encoded = df
    skew_profile = SkewProfile(df, list(effects))
    for factor, level_effects in effects.items():
        lookup_df = level_effects.toDF(factor, f"{factor}_effect")
        encoded = skew_safe_join(
            encoded, lookup_df, [factor], spread_by="claim_id", census=skew_profile
        )
    return encoded.fillna(0.0, [f"{factor}_effect" for factor in effects])
