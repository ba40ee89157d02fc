"""Business rules for claims and patients. Nulls propagate unless documented otherwise."""

from __future__ import annotations

from collections.abc import Mapping
from datetime import date
from decimal import Decimal
from functools import reduce
from operator import and_

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    concat,
    date_from_unix_date,
    format_string,
    greatest,
    length,
    lit,
    lpad,
    try_add,
    unix_date,
    when,
)

from claimstar.functions.money import to_cents

# Each payer's typical reimbursement rate, as a fraction of billed charges.
PAYER_RATES = {
    "Medicare": 0.38,
    "Medicaid": 0.28,
    "Private Insurance": 0.52,
    "Self-Pay": 0.15,
}
PAYERS = tuple(PAYER_RATES)

# The national payment benchmark per stay, the lower bound of "Same" as a ratio, and the labels.
NATIONAL_BENCHMARK = 22000
BENCHMARK_FLOOR_RATIO = 0.85
BENCHMARK_LABELS = ("Above", "Same", "Below")

# Age bands mapped to their exclusive upper bounds.
AGE_BANDS = {"18-29": 30, "30-44": 45, "45-59": 60, "60-74": 75}
OLDEST_BAND = "75+"
ADULT_AGES = (18, 95)

# Prefix and digit count for generated IDs, and the template for hospital names.
CLAIM_ID_FORMAT = ("CLM", 8)
PATIENT_ID_FORMAT = ("PAT", 6)
HOSPITAL_NAME_FORMAT = "%s Hospital of %s"

_EPOCH = date(1970, 1, 1)


def age_band(age: Column, unknown: str | None = OLDEST_BAND) -> Column:
    """Return the age band. Minors map to the youngest band, and null ages to ``unknown``."""
    band = when(age.isNull(), lit(unknown))
    for label, upper_bound in AGE_BANDS.items():
        band = band.when(age < upper_bound, label)
    return band.otherwise(OLDEST_BAND)


def clamp_age(
    age: Column, low: int = ADULT_AGES[0], high: int = ADULT_AGES[1]
) -> Column:
    """Truncate the age to whole years and clamp it to ``low``..``high``."""
    return when(age < low, low).when(age > high, high).otherwise(age.cast("long"))


def expected_cents(
    charge: str, payer: Column, rates: Mapping[str, float] = PAYER_RATES
) -> Column:
    """Return the ``charge`` column times the payer's rate, in cents, rounded half away from zero.

    Uses decimal arithmetic. The result is null if the payer has no rate.
    """
    payer_rate = coalesce(
        *(when(payer == name, lit(Decimal(str(rate)))) for name, rate in rates.items())
    )
    return F.round(to_cents(charge) * payer_rate).cast("long")


def benchmark_class(
    payment: Column,
    benchmark: float = NATIONAL_BENCHMARK,
    floor_ratio: float = BENCHMARK_FLOOR_RATIO,
) -> Column:
    """Label a payment "Above" the benchmark, "Below" its floor, or "Same" (bounds inclusive)."""
    above, same, below = BENCHMARK_LABELS
    floor = float(Decimal(str(benchmark)) * Decimal(str(floor_ratio)))
    return (
        when(payment.between(floor, benchmark), same)
        .when(payment < floor, below)
        .when(payment > benchmark, above)
    )


def discharge_date(admission_date: Column, stay_days: Column) -> Column:
    """Return the admission date plus the length of stay, or null outside years 1 to 9999."""
    epoch_day = try_add(unix_date(admission_date).cast("long"), stay_days.cast("long"))
    in_range = epoch_day.between((date.min - _EPOCH).days, (date.max - _EPOCH).days)
    return when(in_range, date_from_unix_date(epoch_day.cast("int")))


def format_identifier(key: Column, prefix: str, width: int) -> Column:
    """Zero-pad the key to ``width`` digits and add the prefix. Longer keys are never truncated."""
    text = key.cast("string")
    return concat(lit(prefix), lpad(text, greatest(length(text), lit(width)), "0"))


def formatted(template: str, *values: Column) -> Column:
    """Format ``values`` with a printf-style template; return null if any value is null."""
    all_non_null = reduce(and_, (value.isNotNull() for value in values))
    return when(all_non_null, format_string(template, *values))
