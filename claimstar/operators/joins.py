"""Joins that stay parallel when the join key is skewed."""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import expr, lit, xxhash64

from claimstar.operators.frames import drop_nulls
from claimstar.operators.membership import possibly_among, filter_definitely_absent
from claimstar.operators.sizing import (
    get_broadcast_threshold,
    estimate_size_bytes,
    fits_broadcast,
)
from claimstar.operators.skew import SALT_COLUMN, SkewProfile, HotKeys
from claimstar.runtime.scratch import materialize

_FAN_OUT_ROWS_PER_SALT = 100

# The Bloom filter saturates at this multiple of the broadcast threshold (tens of millions of keys).
_PREFILTER_BROADCAST_FACTOR = 32


def prefilter_by_keys(
    stored: DataFrame, batch: DataFrame, on: Sequence[str]
) -> DataFrame:
    """Cheaply filter ``stored`` to a superset of the rows whose join key occurs in ``batch``.

    Rows are dropped during the scan, so the following join shuffles roughly what the batch needs
    rather than the full history. Key sets within the broadcast threshold are broadcast directly,
    and larger ones as a fixed-size Bloom filter. Filtering is skipped if the keys would saturate
    the Bloom filter or are at least as large as the stored table.
    """
    keys = batch.select(*on)
    return _narrowing(stored, keys)(stored, keys)


def _narrowing(
    stored: DataFrame, keys: DataFrame
) -> Callable[[DataFrame, DataFrame], DataFrame]:
    keys_size = estimate_size_bytes(keys)
    threshold = get_broadcast_threshold(keys)
    if (
        keys_size > _PREFILTER_BROADCAST_FACTOR * threshold
        or keys_size >= estimate_size_bytes(stored)
    ):
        return _skip_prefilter
    return possibly_among if keys_size > threshold else _semi_join_keys


def _skip_prefilter(stored: DataFrame, _: DataFrame) -> DataFrame:
    return stored


def _semi_join_keys(stored: DataFrame, keys: DataFrame) -> DataFrame:
    return stored.join(keys.distinct(), keys.columns, "left_semi")


def skew_safe_join(
    rows: DataFrame,
    table: DataFrame,
    on: Sequence[str],
    how: str = "left",
    spread_by: Column | str = "feed_pos",
    census: DataFrame | SkewProfile | None = None,
) -> DataFrame:
    """Equi-join ``rows``, which may have skewed keys, to ``table``.

    If ``table`` fits the broadcast threshold, it is broadcast and ``rows`` is not shuffled.
    Otherwise hot keys, including null, are salted by ``spread_by``, which should vary within a key.
    ``census`` is a cheaper table with the same hot keys as ``rows``, or its skew profile.
    """
    if how not in ("inner", "left", "left_semi", "left_anti"):
        raise ValueError(f"a {how} join would repeat the copies made of unmatched rows")
    if fits_broadcast(table) or not (
        hot_keys := _get_hot_keys(rows if census is None else census, on)
    ):
        return rows.join(table, list(on), how)
    return (
        hot_keys.scatter(rows, spread_by)
        .join(hot_keys.replicate(table), [*on, SALT_COLUMN], how)
        .drop(SALT_COLUMN)
    )


def _get_hot_keys(census: DataFrame | SkewProfile, on: Sequence[str]) -> HotKeys:
    return (
        census.hot[on[0]]
        if isinstance(census, SkewProfile)
        else HotKeys.find(census, on)
    )


def fan_out_join(
    rows: DataFrame,
    table: DataFrame,
    on: Sequence[str],
    spread_by: Column | str,
    census: DataFrame | None = None,
) -> DataFrame:
    """Run a many-to-many inner join, salting hot keys on both sides.

    The output, rather than the input, must be balanced, so salting starts at a few hundred rows per
    key. Every salt on one side is paired with every salt on the other. The partition count is fixed
    so that adaptive query execution (AQE) does not coalesce the partitions.
    """
    sides, salt_cols = [rows, table], []
    skew_inputs = [
        (rows if census is None else census, spread_by),
        (table, xxhash64(*table.columns)),
    ]
    for side, (key_source, salt_by) in enumerate(skew_inputs):
        if hot_keys := HotKeys.find(key_source, on, _FAN_OUT_ROWS_PER_SALT):
            salt_cols.append(f"{SALT_COLUMN}{side}")
            sides[side] = hot_keys.scatter(sides[side], salt_by).withColumnRenamed(
                SALT_COLUMN, salt_cols[-1]
            )
            sides[1 - side] = hot_keys.replicate(sides[1 - side]).withColumnRenamed(
                SALT_COLUMN, salt_cols[-1]
            )
    if not salt_cols:
        return rows.join(table, list(on))
    num_partitions = int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    repartitioned = sides[0].repartition(num_partitions, *on, *salt_cols)
    return repartitioned.join(sides[1].hint("merge"), [*on, *salt_cols]).drop(
        *salt_cols
    )


def lookup_surrogate_key(
    rows: DataFrame,
    dimension: DataFrame,
    natural_key: str,
    key: str,
    spread_by: Column | str = "feed_pos",
    census: SkewProfile | None = None,
) -> DataFrame:
    """Add the dimension's surrogate ``key`` to each row, without dropping or duplicating rows.

    If a natural key has several dimension rows, the highest surrogate key is used. Null or unknown
    natural keys give null. A large dimension is prefiltered so that a small batch does not shuffle
    all of it. ``census`` is the skew profile of a cheaper table with the same natural keys as
    ``rows``.
    """
    dim_keys = drop_nulls(dimension, natural_key).select(natural_key, key)
    if not fits_broadcast(dim_keys):
        dim_keys = prefilter_by_keys(
            dim_keys, rows if census is None else census.rows, [natural_key]
        )
    lookup = dim_keys.groupBy(natural_key).agg(F.max(key).alias(key))
    return skew_safe_join(rows, lookup, [natural_key], "left", spread_by, census)


def flag_in_dimension(
    rows: DataFrame,
    dimension: DataFrame,
    natural_key: str,
    name: str,
    spread_by: Column | str = "feed_pos",
    census: SkewProfile | None = None,
) -> DataFrame:
    """Add a boolean column ``name``, true if the natural key is non-null and in the dimension.

    A large dimension is anti-joined with only the distinct keys, and the rows are then joined to
    the missing keys. If those are too many to broadcast, a Bloom filter selects the rows that must
    be shuffled. ``census`` is the skew profile of a cheaper table containing every key in ``rows``.
    """
    on = [natural_key]

    def add_flag(df: DataFrame, lookup_keys: DataFrame, flag_expr: str) -> DataFrame:
        joined = skew_safe_join(
            df, lookup_keys.withColumn(name, lit(True)), on, "left", spread_by, census
        )
        return joined.select(*rows.columns, expr(flag_expr).alias(name))

    dim_keys = drop_nulls(dimension, natural_key).select(natural_key).distinct()
    if fits_broadcast(dim_keys):
        return add_flag(rows, dim_keys, f"{name} IS NOT NULL")

    source_keys = drop_nulls(
        rows if census is None else census.rows, natural_key
    ).select(natural_key)
    missing_keys = materialize(
        source_keys.distinct().join(dim_keys, on, "left_anti"), "lacking-ids"
    )
    has_key = f"{natural_key} IS NOT NULL"
    in_dimension = f"{has_key} AND {name} IS NULL"
    if _narrowing(rows, missing_keys) is not possibly_among:
        return add_flag(rows, missing_keys, in_dimension)
    resolved = filter_definitely_absent(rows, missing_keys).withColumn(
        name, expr(has_key)
    )
    return resolved.unionByName(
        add_flag(possibly_among(rows, missing_keys), missing_keys, in_dimension)
    )
