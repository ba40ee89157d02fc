"""Boundary tests for column expressions."""

from calendar import monthrange
from datetime import date
from decimal import Decimal
from itertools import product

import pytest
from pyspark.sql.functions import col, count, lit, struct

from claimstar.functions import rules
from claimstar.functions.csv_fields import (
    matches_schema,
    has_expected_field_count,
    split_fields,
    cast_field,
)
from claimstar.functions.dates import (
    calendar_attributes,
    date_key,
    month_number_to_date,
    month_number,
)
from claimstar.functions.money import money_sum, rounded_mean
from claimstar.functions.text import ascii_upper, normalize_label, trimmed
from claimstar.operators.frames import create_local_dataframe
from claimstar.schemas import DATE, DOUBLE, LONG, STRING, columns
from tests.support import collect_column


def check(spark, dtype, expression, cases):
    """Assert that ``expression`` on column ``x`` maps each key in ``cases`` to its value."""
    df = create_local_dataframe(spark, [(value,) for value in cases], columns(x=dtype))
    assert collect_column(df.select(expression.alias("y")), "y") == list(cases.values())


def test_age_band_lower_bounds_are_inclusive(spark):
    bands = {
        -1: "18-29",
        29: "18-29",
        30: "30-44",
        44: "30-44",
        45: "45-59",
        59: "45-59",
    }
    bands |= {60: "60-74", 74: "60-74", 75: "75+", None: "75+"}
    check(spark, LONG, rules.age_band(col("x")), bands)
    check(spark, LONG, rules.age_band(col("x"), unknown="?"), {80: "75+", None: "?"})


def test_clamp_age_truncates_and_preserves_null(spark):
    cases = {12.0: 18, 61.9: 61, 95.5: 95, 1e30: 95, None: None}
    check(spark, DOUBLE, rules.clamp_age(col("x")), cases)


def test_benchmark_band_bounds_are_inclusive(spark):
    cases = {
        18699.99: "Below",
        18700.0: "Same",
        22000.0: "Same",
        22000.01: "Above",
        None: None,
    }
    check(spark, DOUBLE, rules.benchmark_class(col("x")), cases)


def test_expected_payment_requires_exact_payer_match(spark):
    cases = dict(zip(rules.PAYERS, (3800, 2800, 5200, 1500))) | {
        "medicare": None,
        None: None,
    }
    check(spark, STRING, rules.expected_cents("100D", col("x")), cases)


def test_expected_payment_rounds_half_away_from_zero(spark):
    payment_cents = rules.expected_cents("x", lit("Medicare"))
    check(
        spark,
        DOUBLE,
        payment_cents,
        {1.25: 48, -1.25: -48, 0.75: 29, 0.0: 0, None: None},
    )


def test_discharge_date_is_null_when_out_of_range(spark):
    discharge_date = rules.discharge_date(lit(date(2024, 12, 31)), col("x"))
    cases = {
        14: date(2025, 1, 14),
        -1: date(2024, 12, 30),
        2**63 - 1: None,
        -(10**6): None,
    }
    check(spark, LONG, discharge_date, cases)


def test_identifiers_are_zero_padded_without_truncation(spark):
    identifier = rules.format_identifier(col("x"), *rules.PATIENT_ID_FORMAT)
    check(spark, LONG, identifier, {7: "PAT000007", 1234567: "PAT1234567", None: None})


def test_address_and_phone_templates(spark):
    # The address and phone number are synthetic.
    check(
        spark,
        LONG,
        rules.formatted("%d Example Road", col("x")),
        {12: "12 Example Road"},
    )
    phone = rules.formatted("(%03d) %03d-%04d", lit(0), lit(555), col("x"))
    check(spark, LONG, phone, {123: "(000) 555-0123", None: None})


def test_calendar_attributes_use_iso_week_and_calendar_year(spark):
    cases = {
        date(2022, 1, 1): (20220101, 2022, 1, 1, "January", 52, 5, "Saturday", True),
        date(2024, 2, 29): (20240229, 2024, 1, 2, "February", 9, 3, "Thursday", False),
        date(2024, 12, 30): (20241230, 2024, 4, 12, "December", 1, 0, "Monday", False),
    }
    check(spark, DATE, struct(date_key("x"), *calendar_attributes("x").values()), cases)


def test_month_number_round_trips_to_first_of_month(spark):
    cases = {date.min: date.min, date(2024, 12, 31): date(2024, 12, 1), None: None}
    check(spark, DATE, month_number_to_date(month_number("x")), cases)


@pytest.mark.parametrize(
    ("amounts", "total", "mean"),
    [
        ([1.00, 1.01, None], "2.01", 1.01),
        ([-1.00, -1.01], "-2.01", -1.01),
        ([0.1] * 10 + [-1.0], "0", 0.0),
        ([9e16, 9e16, 0.03], "180000000000000000.03", 6e16),
        ([None], None, None),
    ],
)
def test_money_sums_and_means_are_exact(spark, amounts, total, mean):
    df = create_local_dataframe(
        spark, [(amount,) for amount in amounts], columns(x=DOUBLE)
    )
    actual = df.agg(money_sum("x"), rounded_mean(money_sum("x"), count("x"), 2)).first()
    assert tuple(actual) == (total and Decimal(total), mean)


def test_text_normalisation_only_changes_ascii(spark):
    check(
        spark,
        STRING,
        ascii_upper(trimmed("x")),
        {" aßé1 ": "Aßé1", "\ta": "\tA", "  ": None},
    )
    payer_label = normalize_label(col("x"), rules.PAYERS)
    check(
        spark,
        STRING,
        payer_label,
        {"SELF-pay": "Self-Pay", "ſelf-pay": "ſelf-pay", None: None},
    )


def test_csv_fields_are_unquoted_and_otherwise_unchanged(spark):
    cases = {
        "a,": ["a", ""],
        '"St. A\'s, ""East"" wing", x ': ['St. A\'s, "East" wing', " x "],
        '"a\\",""': ["a\\", ""],
        ',"' + '""x' * 50_000 + '"': ["", '"x' * 50_000],
    }
    check(spark, STRING, split_fields(col("x")), cases)
    # These synthetic lines are deliberately malformed.
    malformed_lines = ['a"b,c', '"a"b,c', '"open,b', ' "a",b', "a", "", "a,b,"]
    validation_cases = dict.fromkeys(cases, True) | dict.fromkeys(
        malformed_lines, False
    )
    check(
        spark,
        STRING,
        has_expected_field_count(col("x"), columns(a=STRING, b=STRING)),
        validation_cases,
    )


def test_csv_dates_must_be_valid_calendar_dates(spark):
    def is_valid_date(year, month, day):
        return year > 0 and 1 <= month <= 12 and 1 <= day <= monthrange(year, month)[1]

    date_parts = [
        *product([2023, 2024], range(14), range(33)),
        *product(range(10_000), [2], [29]),
    ]
    cases = {
        "{:04}-{:02}-{:02}".format(*parts): is_valid_date(*parts)
        for parts in date_parts
    }
    check(spark, STRING, matches_schema(col("x"), columns(x=DATE)), cases)


def test_csv_integers_must_fit_in_64_bits(spark):
    boundary_values = (
        2**63 + step * 10**power for step in (-1, 0, 1) for power in range(21)
    )
    cases = {
        str(n): -(2**63) <= n < 2**63
        for value in boundary_values
        for n in (value, -value)
    }
    check(
        spark,
        STRING,
        matches_schema(col("x"), columns(x=LONG)),
        cases | {"0" * 30 + "1": True},
    )


@pytest.mark.parametrize(
    ("kind", "valid", "invalid"),
    [
        (
            LONG,
            {"007": 7, "-0": 0, "": None, str(-(2**63)): -(2**63)},
            [str(2**63), "+1", " 1", "1.0", "-"],
        ),
        (
            DOUBLE,
            {"1": 1.0, "-2.50": -2.5, "NaN": None},
            ["1.", ".5", "1e3", "nan", "9" * 400],
        ),
        (
            DATE,
            {"2024-02-29": date(2024, 2, 29), "2024-03-01 23:59:59": date(2024, 3, 1)},
            [
                "2023-02-29",
                "2024-3-1",
                "2024-03-01 24:00:00",
                "0000-01-01",
                "2024-03-01\n",
            ],
        ),
    ],
)
def test_csv_values_must_match_strict_formats(spark, kind, valid, invalid):
    validation_cases = dict.fromkeys(valid, True) | dict.fromkeys(invalid, False)
    check(spark, STRING, matches_schema(col("x"), columns(x=kind)), validation_cases)
    check(spark, STRING, cast_field(col("x"), kind), valid)
