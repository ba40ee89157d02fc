"""Exact arithmetic on monetary amounts supplied as doubles with cent precision.

A floating-point sum depends on summation order, and therefore on partitioning. These expressions
sum integers and decimals instead, so totals and rounded means are deterministic on any cluster.
An ``amount`` is a column name or a SQL expression.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, expr, lit, try_divide

from claimstar.schemas import MONEY


def to_cents(amount: str) -> Column:
    """Convert the amount to integer cents."""
    return expr(f"CAST(rint(({amount}) * 100) AS BIGINT)")


def to_dollars(cents: Column) -> Column:
    """Convert cents to dollars, as the nearest double."""
    return cents / 100.0


def money_sum(amount: str) -> Column:
    """Aggregate the amount into an exact decimal sum, or null if there are no values.

    Whole dollars and remaining cents are summed as two longs. That is twice as fast as summing
    decimals and has a hundred times the range of summing cents.
    """
    dollars = f"CAST({amount} AS BIGINT)"
    cents = f"CAST(rint(({amount} - {dollars}) * 100) AS BIGINT)"
    return expr(f"CAST(sum({dollars}) + sum({cents}) * 0.01 AS {MONEY.simpleString()})")


def as_amount(total: Column) -> Column:
    """Cast an exact total to double, replacing null with 0."""
    return coalesce(total.cast("double"), lit(0.0))


def money_total(amount: str) -> Column:
    """Aggregate the amount into a double total accurate to the cent, treating nulls as 0."""
    return as_amount(money_sum(amount))


def rounded_mean(total: Column, count: Column, places: int) -> Column:
    """Round the exact ``total / count`` half away from zero; return null if there are no values.

    The operand types give the quotient a scale of 17. For counts below 10**14, that is enough
    precision to distinguish a near tie from an exact tie.
    """
    quotient = try_divide(total.cast("decimal(22,2)"), count.cast("decimal(14,0)"))
    return F.round(quotient, places).cast("double")


def mean_percentage(amount: str, base: str, places: int) -> Column:
    """Average ``amount / base`` over rows where it is defined, as a percentage rounded once.

    Each ratio is a decimal with scale 19, so the sum is order-independent. The mean is accurate
    to 18 places, so exact ties round away from zero and near ties are not mistaken for them.
    """
    ratio = try_divide(
        *(to_cents(operand).cast("decimal(18,0)") for operand in (amount, base))
    )
    mean = F.round(try_divide(F.sum(ratio), F.count(try_divide(amount, base))), 18)
    return (F.round(mean, places + 2) * 100).cast("double")
