"""Deduplicate to the latest or earliest row per key.

These use aggregations rather than window functions, so each task reduces a key to one row before
the shuffle, however many duplicates it has.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import max_by, min_by, struct

_FIXED_WIDTH_TYPES = {"bigint", "boolean", "date", "double", "int", "timestamp_ntz"}


def latest(
    rows: DataFrame,
    keys: Sequence[str],
    order: Sequence[str],
    values: Sequence[str],
    *extra_aggs: Column,
) -> DataFrame:
    """Return ``keys``, the ``values`` of each key's last row by ``order``, and any ``extra_aggs``.

    Rows that tie on ``order`` must be exact duplicates. Null values are preserved.
    """
    return _deduplicate_by_key(max_by, rows, keys, order, values, extra_aggs)


def earliest(
    rows: DataFrame,
    keys: Sequence[str],
    order: Sequence[str],
    values: Sequence[str],
    *extra_aggs: Column,
) -> DataFrame:
    """Like :func:`latest`, but keep the first row by ``order``."""
    return _deduplicate_by_key(min_by, rows, keys, order, values, extra_aggs)


def _deduplicate_by_key(
    agg_func: Callable[..., Column],
    rows: DataFrame,
    keys: Sequence[str],
    order: Sequence[str],
    values: Sequence[str],
    extra_aggs: Sequence[Column],
) -> DataFrame:
    dtypes = dict(rows.dtypes)
    if len(order) == 1 and all(
        dtypes[name] in _FIXED_WIDTH_TYPES for name in (*order, *values)
    ):
        value_aggs = [agg_func(name, order[0]).alias(name) for name in values]
        return rows.groupBy(*keys).agg(*value_aggs, *extra_aggs)

    # Variable-width values force a sort-based aggregation, which is cheapest with a single buffer.
    struct_agg = agg_func(struct(*values), struct(*order)).alias("_chosen")
    deduped = rows.groupBy(*keys).agg(struct_agg, *extra_aggs)
    return deduped.select(
        *("_chosen.*" if name == "_chosen" else name for name in deduped.columns)
    )
