"""Gap-free row numbering and prefix sums over a whole table, without a single-partition sort."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    expr,
    isnull,
    last,
    lit,
    monotonically_increasing_id,
    shiftrightunsigned,
    struct,
)

from claimstar.operators import skew
from claimstar.operators.sizing import fits_broadcast
from claimstar.runtime.scratch import materialize

# Bit widths that split a 64-bit position into nested blocks, innermost first. Positions are unique,
# so a window partition holds at most 2**14 rows or 2**17 block totals, whatever their distribution.
_BLOCK_BITS = (14, 16, 17, 17)
_SIGN_BIT = -(2**63)


def add_prefix_sum(
    rows: DataFrame,
    position: Column,
    weight: Column,
    output_col: str,
    annex: DataFrame | None = None,
) -> DataFrame:
    """Add an exclusive prefix sum: the total ``weight`` of all rows with a lower ``position``.

    ``position`` must be a unique, non-null bigint. Rows are summed within blocks of adjacent
    positions, and block totals are summed recursively within larger blocks. The table is shuffled
    once, nothing is sampled or collected, and the plan stays lazy.

    ``annex`` has one row per input row. It shares some columns with ``rows``, including those used
    by ``position``, and has extra columns that are functionally dependent on the shared ones. The
    extra columns are attached in the same shuffle, which avoids a join.
    """
    # Flip the sign bit so that the unsigned shifts below preserve the order of negative numbers.
    unsigned_pos = position.cast("long").bitwiseXOR(_SIGN_BIT)
    positioned = rows.withColumns(
        {"_place": unsigned_pos, "_weight": weight.cast("long")}
    )
    extra_cols = []
    if annex is not None:
        extra_cols = annex.drop(*rows.columns).columns
        annex = annex.withColumn("_place", unsigned_pos)
    return _sum_within_blocks(positioned, _BLOCK_BITS, annex).select(
        *rows.columns, *extra_cols, col("_before").alias(output_col)
    )


def _running_block_window(*tiebreakers: Column | str) -> WindowSpec:
    window = Window.partitionBy("_block").orderBy("_place", *tiebreakers)
    return window.rowsBetween(Window.unboundedPreceding, 0)


def _attach_extra_columns(rows: DataFrame, annex: DataFrame) -> DataFrame:
    """Sort each ``annex`` row just before its matching row and forward-fill the extra columns."""
    extra_cols = annex.drop(*rows.columns).columns
    shared_cols = annex.drop("_block", "_place", *extra_cols).columns
    packed = annex.withColumn("_annex", struct(*extra_cols)).drop(*extra_cols)
    fill_window = _running_block_window(*shared_cols, isnull("_annex"))
    return (
        rows.unionByName(packed, allowMissingColumns=True)
        .withColumn("_partner", last("_annex", ignorenulls=True).over(fill_window))
        .filter("_annex IS NULL")
        .select(*rows.columns, "_partner.*")
    )


def _sum_within_blocks(
    rows: DataFrame, block_bits: Sequence[int], annex: DataFrame | None = None
) -> DataFrame:
    block_id = shiftrightunsigned("_place", block_bits[0])
    blocked = rows.withColumn("_block", block_id)
    enriched = (
        blocked
        if annex is None
        else _attach_extra_columns(blocked, annex.withColumn("_block", block_id))
    )
    local_sums = enriched.withColumn(
        "_before", F.sum("_weight").over(_running_block_window()) - col("_weight")
    )
    if len(block_bits) == 1:
        return local_sums

    block_totals = blocked.groupBy(col("_block").alias("_place")).agg(
        F.sum("_weight").alias("_weight")
    )
    outer_bits = block_bits[1:]
    if len(outer_bits) > 1 and fits_broadcast(block_totals):
        # Skip the intermediate levels when the block totals are small enough to broadcast.
        outer_bits = [sum(outer_bits)]
    offsets = _sum_within_blocks(block_totals, outer_bits).selectExpr(
        "_place AS _block", "_before AS _offset"
    )
    return local_sums.join(offsets, "_block", "left").withColumn(
        "_before", expr("_before + _offset")
    )


def surrogate_key(
    rows: DataFrame,
    key: str,
    position: str = "feed_pos",
    after: int = 0,
    annex: DataFrame | None = None,
) -> DataFrame:
    """Prepend a gap-free surrogate ``key`` that starts at ``after + 1``, ordered by ``position``.

    ``position`` must name a unique bigint column. Extra columns from ``annex`` are attached as in
    :func:`add_prefix_sum`.
    """
    numbered = add_prefix_sum(rows, col(position), lit(1), "_earlier", annex)
    return numbered.select(
        (col("_earlier") + after + 1).alias(key), *numbered.columns[:-1]
    )


def add_sort_position(
    rows: DataFrame, order: Sequence[Column | str], output_col: str
) -> DataFrame:
    """Add a unique bigint that increases with ``order``, for rows that lack a position column.

    The rows are globally sorted and materialized, so all downstream reads see the same positions.
    """
    return materialize(
        rows.orderBy(*order).withColumn(output_col, monotonically_increasing_id()),
        "positions",
    )


def add_range_bucket(
    rows: DataFrame, order: Sequence[Column | str], output_col: str
) -> DataFrame:
    """Add a bucket id that increases with ``order``, with at most ``ROWS_PER_SALT`` rows each."""
    positioned = add_sort_position(rows, order, output_col)
    return positioned.withColumn(
        output_col, expr(f"{output_col} DIV {skew.ROWS_PER_SALT}")
    )
