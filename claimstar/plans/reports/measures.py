"""Report measures and the two-stage aggregation that computes them.

Reports never join at claim grain. The fact table is first pre-aggregated to one row per dimension
key, using map-side partial aggregation, then joined to the dimension and aggregated again. This
avoids join skew: a hospital with a third of all claims costs no more than any other.
"""

from __future__ import annotations

from collections.abc import Iterable, Mapping, Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import asc_nulls_last, desc_nulls_last

from claimstar.functions.money import money_sum, rounded_mean
from claimstar.runtime.scratch import materialize
from claimstar.runtime.session import map_concurrently
from claimstar.warehouse.star import Star


class Measure(NamedTuple):
    """Named partial aggregates over claim rows and the final aggregate that combines them."""

    parts: dict[str, Column]
    result: Column


def claim_count() -> Measure:
    """Number of claims, including those with a null payment."""
    return Measure({"_claims": F.count("*")}, F.sum("_claims"))


def _mean(column: str, total: Column, places: int, scale: int = 1) -> Measure:
    partials = {f"_{column}_sum": total, f"_{column}_count": F.count(column)}
    total, count = (F.sum(name) for name in partials)
    return Measure(partials, rounded_mean(total * scale, count, places))


def mean_payment() -> Measure:
    """Mean of the non-null payments, rounded to the cent."""
    return _mean("avg_payment", money_sum("avg_payment"), places=2)


def total_payment() -> Measure:
    """Sum of the non-null payments, or null if there are none."""
    partials = {"_avg_payment_sum": money_sum("avg_payment")}
    return Measure(partials, F.sum("_avg_payment_sum").cast("double"))


def mean_stay() -> Measure:
    """Mean length of stay in days, ignoring nulls and rounded to one decimal place."""
    return _mean("length_of_stay", F.sum("length_of_stay"), places=1)


def readmissions() -> Measure:
    """Sum of the readmission flags as reported by the source."""
    partials = {"_readmission_flag_sum": F.sum("readmission_flag")}
    return Measure(partials, F.sum("_readmission_flag_sum"))


def readmission_rate() -> Measure:
    """Mean of the non-null readmission flags as a percentage, rounded to one decimal place."""
    return _mean("readmission_flag", F.sum("readmission_flag"), places=1, scale=100)


def _get_partial_aggregates(measures: Iterable[Measure]) -> dict[str, Column]:
    return {name: expr for measure in measures for name, expr in measure.parts.items()}


class PreAggregatedStar(Star):
    """A star schema with materialized fact rollups for groupings that several reports share.

    ``rollup_specs`` maps tuples of fact grouping columns to measures. A report reads a rollup if it
    contains all the required columns, and otherwise falls back to the fact table.
    """

    def __init__(
        self, star: Star, rollup_specs: Mapping[tuple[str, ...], Sequence[Measure]]
    ):
        super().__init__(star.table)

        def build_rollup(keys: tuple[str, ...]) -> DataFrame:
            return materialize(
                star.fact_totals(keys, _get_partial_aggregates(rollup_specs[keys])),
                "rollup",
            )

        self._rollups = map_concurrently(
            star.fact.sparkSession, build_rollup, rollup_specs
        )

    def fact_totals(
        self, keys: Sequence[str], totals: Mapping[str, Column]
    ) -> DataFrame:
        for rollup in self._rollups:
            if {*keys, *totals} <= set(rollup.columns):
                return rollup
        return super().fact_totals(keys, totals)


def aggregate_by_dimension(
    star: Star,
    foreign_key: str,
    attributes: Sequence[str],
    fact_cols: Sequence[str] = (),
    **measures: Measure,
) -> DataFrame:
    """Aggregate ``measures`` by a dimension's ``attributes`` and the fact's ``fact_cols``.

    Claims with no matching dimension row are dropped. Dimension rows with identical attributes are
    grouped together.
    """
    return (
        star.fact_totals(
            [foreign_key, *fact_cols], _get_partial_aggregates(measures.values())
        )
        .join(star.attributes(foreign_key, *attributes), foreign_key)
        .groupBy(*attributes, *fact_cols)
        .agg(*(measure.result.alias(name) for name, measure in measures.items()))
    )


def ascending(*columns: str) -> list[Column]:
    return [asc_nulls_last(column) for column in columns]


def descending_with_tiebreakers(measure: str, *tiebreakers: str) -> list[Column]:
    """Return a total ordering: ``measure`` descending, ``tiebreakers`` ascending, nulls last."""
    return [desc_nulls_last(measure), *ascending(*tiebreakers)]
