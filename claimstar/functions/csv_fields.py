"""Column expressions for strict validation and parsing of a CSV line.

Spark's CSV reader accepts stray quotes, exponents and thousands separators, and validates only the
columns that a query selects. Every line of a feed must be accounted for, so these expressions are
strict. Lines in other tools' formats can first be converted with :func:`normalize_line`.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import (
    concat,
    concat_ws,
    get,
    lit,
    nanvl,
    regexp_extract_all,
    regexp_replace,
    replace,
    split,
    substring_index,
    transform,
    when,
)
from pyspark.sql.types import DataType, StructType

from claimstar.schemas import DATE, DOUBLE, LONG

# An RFC 4180 field. Possessive quantifiers keep matching linear on fields of any length.
_FIELD = r'(?:"(?:[^"]++|"")*+"|[^",]*+)'
# Like _FIELD, but group 1 captures the content without any enclosing quotes.
_FIELD_CONTENT = r'"?+((?<=")(?:[^"]++|"")*+|[^",]*+)"?+'

_MONTH_AND_DAY = "(?:0[1-9]|1[0-2])-(?:0[1-9]|1[0-9]|2[0-8])|(?:0[13-9]|1[0-2])-(?:29|30)|(?:0[13578]|1[02])-31"
_MULTIPLE_OF_FOUR = "(?:[02468][048]|[13579][26])"
_LEAP_YEAR = f"(?:[0-9]{{2}}(?!00){_MULTIPLE_OF_FOUR}|{_MULTIPLE_OF_FOUR}00)"
_TIME_OF_DAY = "(?:[01][0-9]|2[0-3]):[0-5][0-9]:[0-5][0-9]"


def _digits_up_to(limit: int) -> str:
    """Build a regex matching integers from 0 to ``limit``, with optional leading zeros."""
    digits = str(limit)
    below_limit_patterns = (
        f"{digits[:index]}[0-{int(digit) - 1}][0-9]{{{len(digits) - index - 1}}}"
        for index, digit in enumerate(digits)
        if digit != "0"
    )
    return f"(?=[0-9])0*+(?:[0-9]{{0,{len(digits) - 1}}}+|{'|'.join(below_limit_patterns)}|{digits})"


# Patterns for the valid values of each type, in the required format. Strings are unrestricted.
_TYPE_PATTERNS = {
    LONG: f"{_digits_up_to(2**63 - 1)}|-{_digits_up_to(2**63)}",
    DOUBLE: r"-?(?=[0-9])0*+[0-9]{0,308}+(?:\.[0-9]++)?|NaN",
    DATE: f"(?!0000)(?:[0-9]{{4}}-(?:{_MONTH_AND_DAY})|{_LEAP_YEAR}-02-29)(?: {_TIME_OF_DAY})?",
}

# Null markers used by spreadsheets and DataFrame libraries. Each must match the entire field.
NULL_MARKERS = (
    "NA",
    "N/A",
    "n/a",
    "<NA>",
    "#NA",
    "#N/A",
    "#N/A N/A",
    "NULL",
    "null",
    "None",
    "NaN",
    "nan",
    "-NaN",
    "-nan",
    "1.#IND",
    "-1.#IND",
    "1.#QNAN",
    "-1.#QNAN",
)

# (pattern, replacement) pairs that convert each type's alternative formats to the strict format.
_NORMALIZATION_RULES = {
    LONG: [(r"(?<=[0-9])\.0+\z", "")],
    DATE: [
        (r"\A([0-9]{4})/([0-9]{2})/([0-9]{2})", "$1-$2-$3"),
        (r"\A([0-9]{2})/([0-9]{2})/([0-9]{4})", "$3-$1-$2"),
        (r"\A([0-9-]{10})T", "$1 "),
    ],
}


def is_well_quoted(line: Column) -> Column:
    """Check that the line is a properly quoted record with any number of fields."""
    return line.rlike(rf"\A{_FIELD}(?:,{_FIELD})*+\z")


def has_unclosed_quote(line: Column) -> Column:
    """Check whether the line is properly quoted except for its last field's closing quote."""
    return is_well_quoted(concat(line, lit('"')))


def has_expected_field_count(line: Column, schema: StructType) -> Column:
    """Check that the line is properly quoted and has one field per column."""
    return line.rlike(rf"\A{_FIELD}(?:,{_FIELD}){{{len(schema) - 1}}}\z")


def matches_schema(line: Column, schema: StructType) -> Column:
    """Check quoting and field count, and that each field is empty or valid for its column's type.

    A single regex validates the line without splitting or casting it.
    """

    def build_field_pattern(data_type: DataType) -> str:
        pattern = _TYPE_PATTERNS.get(data_type)
        return f'(?:{pattern}||"(?:{pattern}|)")' if pattern else _FIELD

    return line.rlike(
        rf"\A{','.join(build_field_pattern(column.dataType) for column in schema)}\z"
    )


def extract_raw_fields(line: Column) -> Column:
    """Split a properly quoted line into fields without outer quotes. Inner quotes stay escaped."""
    regex_fields = regexp_extract_all(
        concat(line, lit(",")), lit(f"{_FIELD_CONTENT},"), 1
    )
    return when(line.contains('"'), regex_fields).otherwise(split(line, ",", -1))


def normalize_line(fields: Column, indices: Column, schema: StructType) -> Column:
    """Build a strict-format line from the :func:`extract_raw_fields` values at ``indices``.

    Null markers become empty, integers lose a trailing ``.0``, and dates use dash separators.
    """
    normalized = []
    for index, column in enumerate(schema):
        field = value = get(fields, get(indices, index))
        for pattern, replacement in _NORMALIZATION_RULES.get(column.dataType, ()):
            value = regexp_replace(value, pattern, replacement)
        normalized.append(when(field.isin(*NULL_MARKERS), "").otherwise(value))
    return concat(lit('"'), concat_ws('","', *normalized), lit('"'))


def _unescape_quotes(field: Column) -> Column:
    return replace(field, lit('""'), lit('"'))


def split_fields(line: Column) -> Column:
    """Split a properly quoted line into unquoted, unescaped fields.

    Spark evaluates ``transform`` in interpreted mode. Loads use :func:`extract_raw_fields` and
    :func:`cast_fields` instead, which support codegen.
    """
    return transform(extract_raw_fields(line), _unescape_quotes)


def cast_field(text: Column, data_type: DataType) -> Column:
    """Cast a raw field to ``data_type``. Empty strings and NaN become null; dates drop the time."""
    if data_type == DATE:
        return substring_index(text, " ", 1).try_cast("date")
    if data_type == DOUBLE:
        return nanvl(text.try_cast("double"), lit(None))
    if data_type == LONG:
        return text.try_cast("long")
    return when(text != "", _unescape_quotes(text))


def cast_fields(fields: Column, schema: StructType) -> list[Column]:
    """Cast the array from :func:`extract_raw_fields` to one column per field of ``schema``."""
    return [
        cast_field(get(fields, index), column.dataType).alias(column.name)
        for index, column in enumerate(schema)
    ]
