"""Helpers for building small test inputs and comparing results with reference SQL."""

import re
from contextlib import contextmanager
from datetime import date, datetime
from pathlib import Path
from urllib.parse import urlparse

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql.pandas.types import to_arrow_schema

from claimstar.operators import skew
from claimstar.schemas import FEED_SCHEMAS, SOURCE_SCHEMAS, STAR_TABLES
from claimstar.sources.feeds import Feeds

# A valid synthetic row for each table. Tests override only the values they care about.
_CLAIM = {
    "claim_id": "C1",
    "provider_id": 1,
    "patient_id": "P1",
    "diagnosis_code": "A01",
    "admit_date": date(2024, 3, 1),
    "discharge_date": date(2024, 3, 5),
    "length_of_stay": 4,
    "covered_charges": 100.0,
    "avg_payment": 38.0,
    "payer_type": "Medicare",
    "compared_to_national": "Below",
    "readmission_flag": 0,
}
_PATIENT = {
    "patient_id": "P1",
    "age": 50,
    "gender": "F",
    "race": "Group A",
    "state": "AA",
    "insurance_type": "Medicare",
}
VALID_ROWS = {
    "claims": _CLAIM | {"submitted_at": datetime(2024, 3, 6)},
    "hospitals": {
        "provider_id": 1,
        "hospital_name": "Example Hospital",
        "address": None,
        "city": "Exampleton",
        "state": "AA",
        "hospital_type": "Rural",
        "bed_count": 10,
    },
    "patients": _PATIENT,
    "diagnoses": {
        "diagnosis_code": "A01",
        "diagnosis_name": "Example fever",
        "category": "Infection",
        "avg_los_days": 4.0,
    },
    "claim_updates": _CLAIM
    | {"updated_at": datetime(2024, 4, 1), "update_kind": "replace"},
    "patient_updates": _PATIENT | {"updated_at": datetime(2024, 4, 1)},
    "feed_lines": {},
}
CLAIM_LINE = "C1,1,P1,A01,2024-03-01,2024-03-05,4,100.00,38.00,Medicare,Below,0"

# Result columns that are quotients of floating-point sums. All other doubles must match exactly.
_UNROUNDED_COLUMN_PATTERN = re.compile(
    r".*_(ratio|share|mean|change_pct)|private_to_medicare|typical_days|occupancy|completion|lift"
    r"|fitted_rate|expected_later"
)
_SQL_TYPES = {
    "string": "VARCHAR",
    "timestamp_ntz": "TIMESTAMP",
    "array<string>": "VARCHAR[]",
}


class Stopped(Exception):
    """Raised to simulate a job being killed."""


def raise_stopped(*_):
    raise Stopped


def make_arrow_table(name, rows):
    """Build an Arrow table for the source, filling in valid defaults and sequential row numbers."""
    schema = SOURCE_SCHEMAS[name]
    records = [
        {schema.names[0]: n} | VALID_ROWS[name] | row
        for n, row in enumerate(rows, start=1)
    ]
    return pa.Table.from_pylist(records, to_arrow_schema(schema))


def make_source_df(spark, name, rows):
    return spark.createDataFrame(make_arrow_table(name, rows), SOURCE_SCHEMAS[name])


def make_feeds(spark, **rows):
    """Build feeds from the given rows. Omitted feeds default to one valid row."""
    return Feeds.of(
        **{
            name: make_source_df(spark, name, rows.get(name, [{}]))
            for name in FEED_SCHEMAS
        }
    )


def write_tables(data_dir, **rows):
    """Write every source table to ``data_dir`` as Parquet. Omitted tables are empty."""
    for name in SOURCE_SCHEMAS:
        pq.write_table(
            make_arrow_table(name, rows.get(name, [])), data_dir / f"{name}.parquet"
        )
    return str(data_dir)


def write_csv(path, feed, lines):
    path.write_text("\n".join([",".join(FEED_SCHEMAS[feed].names), *lines]) + "\n")


def write_delivery(delivery_dir):
    """Write a valid synthetic CSV delivery with one claim."""
    lines_by_feed = {
        "hospitals": ['1,"St. A\'s, ""East"" wing",,Exampleton,AA,02134,,Rural,10'],
        "patients": ["P1,50,F,Group A,AA,Medicare"],
        "diagnoses": [
            f"{code},Example fever,Infection,4.0" for code in ("Z01", "A01", "M01")
        ],
        "claims": [CLAIM_LINE],
    }
    for feed, lines in lines_by_feed.items():
        write_csv(delivery_dir / f"{feed}.csv", feed, lines)


def read_star_rows(warehouse):
    """Return the rows visible to SQL readers in each of the five star schema tables."""
    return {
        table.name: collect_sorted_rows(warehouse.namespace.table(table))
        for table in STAR_TABLES
    }


def list_data_files(warehouse, table):
    """Return all data files on disk for the table, including those no longer referenced."""
    return set(Path(urlparse(warehouse.location).path, table.name).rglob("*.parquet"))


def _sort_key(row):
    return [(value is None, "" if value is None else str(value)) for value in row]


def collect_sorted_rows(df, *column_names):
    """Collect the DataFrame's rows as sorted tuples, with nulls last."""
    rows = (tuple(row) for row in df.select(*(column_names or ["*"])).collect())
    return sorted(rows, key=lambda row: [(value is None, value) for value in row])


def collect_column(df, column_name):
    """Collect one column's values, preserving row order."""
    return [row[column_name] for row in df.collect()]


def get_physical_plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


def get_shuffled_columns(df):
    """Return the set of column names for each shuffle in the physical plan."""

    def to_list(scala_seq):
        return [scala_seq.apply(n) for n in range(scala_seq.size())]

    def iter_shuffle_columns(node):
        if node.nodeName() == "Exchange":
            yield {column.name() for column in to_list(node.output())}
        for child in to_list(node.children()):
            yield from iter_shuffle_columns(child)

    return list(
        iter_shuffle_columns(df._jdf.queryExecution().executedPlan().initialPlan())
    )


@contextmanager
def session_settings(spark, settings):
    original_settings = {key: spark.conf.get(key) for key in settings}
    try:
        for key, value in settings.items():
            spark.conf.set(key, value)
        yield
    finally:
        for key, value in original_settings.items():
            spark.conf.set(key, value)


@contextmanager
def treated_as_huge(spark):
    """Force large-table code paths by disabling auto-broadcast and lowering the salting threshold."""
    with (
        pytest.MonkeyPatch.context() as monkeypatch,
        session_settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}),
    ):
        monkeypatch.setattr(skew, "ROWS_PER_SALT", 4)
        yield


def connect_duckdb(data_dir, **dataframes):
    """Open an in-process DuckDB connection with the source tables and ``dataframes`` as views."""
    connection = duckdb.connect()
    for name in SOURCE_SCHEMAS:
        connection.read_parquet(f"{data_dir}/{name}.parquet").create_view(name)
    for name, df in dataframes.items():
        connection.register(name, df.toArrow())
    return connection


def assert_matches_sql(df, sql, data_dir):
    """Assert that ``df`` matches the query's schema and rows, and its row order if it sorts."""
    connection = connect_duckdb(data_dir)
    reference = connection.sql(sql)
    actual_schema = [
        (name, _SQL_TYPES.get(dtype, dtype.upper())) for name, dtype in df.dtypes
    ]
    assert actual_schema == [
        (name, str(dtype)) for name, dtype in zip(reference.columns, reference.types)
    ]

    approx_mask = [
        bool(_UNROUNDED_COLUMN_PATTERN.fullmatch(name)) for name in df.columns
    ]
    actual = [tuple(row) for row in df.collect()]
    expected = reference.fetchall()
    if "\nORDER BY" not in sql:
        for rows in (actual, expected):
            rows.sort(
                key=lambda row: _sort_key(
                    v for v, is_approx in zip(row, approx_mask) if not is_approx
                )
            )
    assert len(actual) == len(
        expected
    ), f"{len(actual)} rows instead of {len(expected)}"
    for actual_row, expected_row in zip(actual, expected):
        if actual_row != expected_row:
            approx_row = tuple(
                (
                    pytest.approx(value, rel=1e-9)
                    if is_approx and value is not None
                    else value
                )
                for value, is_approx in zip(expected_row, approx_mask)
            )
            assert actual_row == approx_row, f"{actual_row} instead of {expected_row}"
