"""Train claim models, persist them in the warehouse and use them to score new claims.

Models are linear in a few numeric features and the target encodings of diagnosis, payer and
hospital. Training takes a small, fixed number of passes. Scoring needs only joins and arithmetic.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping
from dataclasses import dataclass
from functools import partial, reduce
from typing import NamedTuple

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector
from pyspark.ml.regression import LinearRegression
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, col, exp, expr, greatest, least, lit, year
from pyspark.sql.types import ArrayType

from claimstar.models.features import fit_target_encodings, apply_target_encodings
from claimstar.operators.frames import create_local_dataframe, drop_nulls
from claimstar.runtime.scratch import materialize
from claimstar.schemas import DOUBLE, LONG, STRING, Table, columns
from claimstar.warehouse.store import Warehouse

# Categorical columns, in the order their target encodings are fitted.
_FACTOR_COLUMNS = columns(
    diagnosis_code=STRING, payer_type=STRING, hospital_type=STRING, provider_id=LONG
)


@dataclass(frozen=True)
class ModelSpec:
    """Definition of a model's target and features.

    ``outcome`` is a SQL expression over ``claim_columns`` that is null for invalid outcomes.
    ``inputs`` returns the numeric features for a model trained on admissions before a given year.
    Continuous targets are transformed by ``scale`` and fitted by least squares; ``unscale`` is the
    inverse transform. Without them, the target is binary and is fitted by logistic regression.
    """

    name: str
    claim_columns: tuple[str, ...]
    outcome: str
    result_columns: tuple[str, str]
    inputs: Callable[[int], list[Column]]
    scale: Callable[[Column], Column] | None = None
    unscale: Callable[[Column], Column] | None = None

    def terms(self, before_year: int) -> list[Column]:
        return [
            *self.inputs(before_year),
            *(col(f"{name}_effect") for name in _FACTOR_COLUMNS.names),
        ]


class ModelFit(NamedTuple):
    """A model's coefficients and the range of its training labels."""

    before_year: int
    intercept: float
    weights: list[float]
    lowest: float
    highest: float


_FIT_COLUMNS = columns(
    before_year=LONG,
    intercept=DOUBLE,
    weights=ArrayType(DOUBLE),
    lowest=DOUBLE,
    highest=DOUBLE,
)


@dataclass(frozen=True)
class Model:
    """A trained model. ``effects`` maps each factor to a lookup table of ``effect`` by level."""

    spec: ModelSpec
    fit: ModelFit
    effects: Mapping[str, DataFrame]

    def score(self, enriched_df: DataFrame) -> DataFrame:
        """Return the id, actual outcome (if known) and prediction for each enriched claim.

        Predictions are clipped to the range seen in training and never use the actual outcome.
        """
        spec, fit = self.spec, self.fit
        weighted = (
            term * weight
            for term, weight in zip(spec.terms(fit.before_year), fit.weights)
        )
        linear_predictor = sum(weighted, lit(fit.intercept))
        fitted = linear_predictor if spec.scale else 1 / (1 + exp(-linear_predictor))
        clipped = greatest(lit(fit.lowest), least(lit(fit.highest), fitted))
        prediction = spec.unscale(clipped) if spec.unscale else clipped
        encoded = apply_target_encodings(enriched_df, self.effects)
        return encoded.select("claim_id", expr(spec.outcome), prediction).toDF(
            "claim_id", *spec.result_columns
        )


def train(spec: ModelSpec, enriched_df: DataFrame, before_year: int) -> Model:
    """Train a model on the labelled claims admitted before ``before_year``.

    ``enriched_df`` is scanned several times, so it should be materialized. If all outcomes are
    equal, or there are none, the model predicts a constant.
    """
    outcome = expr(spec.outcome).cast("double")
    history_df = enriched_df.filter(year("admit_date") < before_year)
    labelled = history_df.withColumn(
        "label", spec.scale(outcome) if spec.scale else outcome
    )
    train_df = drop_nulls(labelled, "label")
    min_label, mean_label, max_label = train_df.selectExpr(
        "min(label)", "avg(label)", "max(label)"
    ).first()
    if min_label == max_label:
        constant = min_label or 0.0
        return Model(spec, ModelFit(before_year, constant, [], constant, constant), {})

    encoded, effects = fit_target_encodings(
        train_df, _FACTOR_COLUMNS.names, col("label") - mean_label
    )
    features = array(*spec.terms(before_year)).alias("terms")
    examples = materialize(encoded.select(features, "label"), "examples")
    if spec.scale:
        estimator = LinearRegression(solver="normal", regParam=1e-4)
    else:
        estimator = LogisticRegression(regParam=1e-4, maxIter=15, tol=1e-4)
    ml_model = estimator.fit(
        examples.withColumn("features", array_to_vector(col("terms")))
    )
    weights = ml_model.coefficients.toArray().tolist()
    return Model(
        spec,
        ModelFit(before_year, ml_model.intercept, weights, min_label, max_label),
        effects,
    )


def evaluate_predictions(predictions: DataFrame) -> DataFrame:
    """Return one row of metrics comparing :meth:`Model.score` predictions with known outcomes."""
    return drop_nulls(
        predictions.toDF("claim_id", "outcome", "prediction"), "outcome"
    ).selectExpr(
        "count(*) AS known_outcomes",
        "avg(outcome) AS mean_outcome",
        "avg(prediction) AS mean_prediction",
        "avg(abs(outcome - prediction)) AS mean_absolute_error",
        "1 - try_divide(avg(pow(outcome - prediction, 2)), var_pop(outcome)) AS explained_share",
    )


def _get_model_tables(spec: ModelSpec) -> tuple[Table, Table]:
    """Return the fit and effects tables. Each effects row has only one non-null factor column."""
    effects_table = Table(
        f"{spec.name}_model_effects", columns(_FACTOR_COLUMNS, effect=DOUBLE)
    )
    return Table(f"{spec.name}_model", _FIT_COLUMNS), effects_table


def save_model(warehouse: Warehouse, model: Model) -> None:
    """Atomically overwrite the stored coefficients and effects for the model's spec."""
    fit_table, effects_table = _get_model_tables(model.spec)
    effects_df = reduce(
        partial(DataFrame.unionByName, allowMissingColumns=True),
        model.effects.values(),
        create_local_dataframe(warehouse.spark, [], effects_table.schema),
    )
    fit_df = create_local_dataframe(warehouse.spark, [model.fit], fit_table.schema)
    with warehouse.load() as load:
        load.replace_all({fit_table: fit_df, effects_table: effects_df})


def load_model(warehouse: Warehouse, spec: ModelSpec) -> Model:
    """Load the most recently saved model for ``spec``."""
    fit_df, effects_df = map(warehouse.snapshot().read, _get_model_tables(spec))
    if (fit := fit_df.first()) is None:
        raise LookupError(
            f"{warehouse.namespace.name} has no {spec.name} model; train one first"
        )
    effects = {
        name: drop_nulls(effects_df, name).select(name, "effect")
        for name in _FACTOR_COLUMNS.names
    }
    return Model(spec, ModelFit(*fit), effects)
