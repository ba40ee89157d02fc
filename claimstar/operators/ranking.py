"""Top-N ranking and exact quantiles for groups that may be too large to sort in one task."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from fractions import Fraction

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, floor, lit, log1p, pmod, when, xxhash64

from claimstar.operators.joins import skew_safe_join
from claimstar.runtime.scratch import materialize

_NUM_SALTS = 64

# Histogram bins are 1/64 wide on a log scale, so fewer than 5,600 bins cover the bigint range.
_BINS_PER_LOG_UNIT = 64


def top_n_per_group(
    rows: DataFrame,
    group_cols: Sequence[str],
    order: Sequence[Column | str],
    n: int,
    rank_col: str,
    spread_by: Column | str,
) -> DataFrame:
    """Return the top ``n`` rows of each group by ``order``, numbered from 1 in ``rank_col``.

    Groups are first salted by ``spread_by``, and only the top rows per salt reach the final
    ranking. Spark also prunes each salted group to ``n`` rows in every task before the shuffle.
    """

    def select_top_n(candidates: DataFrame, *salt_cols: Column) -> DataFrame:
        row_number = F.row_number().over(
            Window.partitionBy(*group_cols, *salt_cols).orderBy(*order)
        )
        return candidates.withColumn(rank_col, row_number).filter(col(rank_col) <= n)

    top_per_salt = select_top_n(rows, pmod(xxhash64(spread_by), lit(_NUM_SALTS)))
    return select_top_n(top_per_salt).withColumn(rank_col, col(rank_col).cast("long"))


def exact_quantiles(
    rows: DataFrame,
    group_cols: Sequence[str],
    value_col: str,
    quantiles: Mapping[str, Fraction],
    spread_by: Column | str,
) -> DataFrame:
    """Return each group's row count, ``group_rows``, and one column per named quantile.

    Quantile q is the value at rank ceil(q * group_rows). ``value_col`` must be a bigint, and
    neither it nor the group columns may be null. A histogram locates the bin containing each rank,
    and a second pass counts rows per distinct value in only those bins. No group is fully sorted.
    """
    log_bin = floor(log1p(F.abs(col(value_col).cast("double"))) * _BINS_PER_LOG_UNIT)
    binned = rows.withColumn(
        "_bin", when(col(value_col) < 0, -log_bin).otherwise(log_bin)
    )

    group_window = Window.partitionBy(*group_cols)
    target_ranks = ", ".join(
        f"'{name}', (group_rows * {q.numerator} + {q.denominator - 1}) DIV {q.denominator}"
        for name, q in quantiles.items()
    )
    target_bins = materialize(
        binned.groupBy(*group_cols, "_bin")
        .agg(count("*").alias("_rows"))
        .withColumns(
            {
                "_before": F.sum("_rows").over(group_window.orderBy("_bin"))
                - col("_rows"),
                "group_rows": F.sum("_rows").over(group_window),
            }
        )
        .selectExpr(
            "*", f"stack({len(quantiles)}, {target_ranks}) AS (_quantile, _place)"
        )
        .filter("_place > _before AND _place <= _before + _rows")
        .selectExpr(
            *group_cols, "_bin", "group_rows", "_quantile", "_place - _before AS _place"
        ),
        "quantile-bins",
    )

    cumulative_count = F.sum("_rows").over(
        Window.partitionBy(*group_cols, "_quantile").orderBy(value_col)
    )
    return (
        skew_safe_join(binned, target_bins, [*group_cols, "_bin"], "inner", spread_by)
        .groupBy(*group_cols, "group_rows", "_quantile", "_place", value_col)
        .agg(count("*").alias("_rows"))
        .withColumn("_through", cumulative_count)
        .filter("_through >= _place")
        .groupBy(*group_cols, "group_rows")
        .agg(
            *(
                F.min(when(col("_quantile") == name, col(value_col))).alias(name)
                for name in quantiles
            )
        )
    )
