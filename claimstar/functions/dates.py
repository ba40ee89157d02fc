"""Calendar expressions that are independent of the session time zone and locale."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    add_months,
    dayofmonth,
    expr,
    get,
    quarter,
    trunc,
    weekofyear,
    year,
)

MONTH_NAMES = (
    "January",
    "February",
    "March",
    "April",
    "May",
    "June",
    "July",
    "August",
    "September",
    "October",
    "November",
    "December",
)
DAY_NAMES = (
    "Monday",
    "Tuesday",
    "Wednesday",
    "Thursday",
    "Friday",
    "Saturday",
    "Sunday",
)
SATURDAY = DAY_NAMES.index("Saturday")


def date_key(date_col: Column | str) -> Column:
    """Return the date as a YYYYMMDD integer key."""
    return (
        year(date_col).cast("long") * 10000
        + F.month(date_col) * 100
        + dayofmonth(date_col)
    )


def month_start(date_col: Column | str) -> Column:
    return trunc(date_col, "month")


def month_number(date_col: Column | str) -> Column:
    """Return the months since the start of year 0, for computing calendar month differences."""
    return year(date_col).cast("long") * 12 + F.month(date_col) - 1


def month_number_to_date(month: Column) -> Column:
    """Convert a :func:`month_number` value to the first day of that month."""
    return add_months(expr("DATE '0001-01-01'"), (month - 12).cast("int"))


def month_name(month: Column) -> Column:
    """Return the full English name of a month (January = 1)."""
    return get(expr(f"array{MONTH_NAMES}"), month.cast("int") - 1)


def weekday_attributes(weekday: Column) -> dict[str, Column]:
    """Return the number, name and weekend flag for a day of the week (Monday = 0)."""
    return {
        "day_of_week": weekday.cast("long"),
        "day_name": get(expr(f"array{DAY_NAMES}"), weekday.cast("int")),
        "is_weekend": weekday >= SATURDAY,
    }


def calendar_attributes(date_col: Column | str) -> dict[str, Column]:
    """Return the eight attribute columns of the date dimension.

    ``week`` is the ISO week while ``year`` is the calendar year: 2022-01-01 is 2022, week 52.
    """
    return {
        "year": year(date_col).cast("long"),
        "quarter": quarter(date_col).cast("long"),
        "month": F.month(date_col).cast("long"),
        "month_name": month_name(F.month(date_col)),
        "week": weekofyear(date_col).cast("long"),
        **weekday_attributes(F.weekday(date_col)),
    }
