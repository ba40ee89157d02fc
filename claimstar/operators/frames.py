"""Small helpers for combining and creating DataFrames."""

from __future__ import annotations

from collections.abc import Iterable, Sequence
from functools import reduce

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union the DataFrames by column name, keeping duplicates."""
    return reduce(DataFrame.unionByName, dfs)


def drop_nulls(rows: DataFrame, *cols: str) -> DataFrame:
    """Drop rows with a null in any of ``cols``, using a filter that supports predicate pushdown."""
    return rows.where(" AND ".join(f"{name} IS NOT NULL" for name in cols))


def merge_totals(
    stored: DataFrame, deltas: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Add ``deltas`` to the ``stored`` counts and sums per ``keys``, matching columns by name."""
    sums = (F.sum(name).alias(name) for name in stored.columns if name not in keys)
    return deltas.select(*stored.columns).unionByName(stored).groupBy(*keys).agg(*sums)


def build_arrow_table(rows: Iterable[Sequence], schema: StructType) -> pa.Table:
    records = [dict(zip(schema.names, row, strict=True)) for row in rows]
    return pa.Table.from_pylist(records, to_arrow_schema(schema))


def create_local_dataframe(
    spark: SparkSession, rows: Iterable[Sequence], schema: StructType
) -> DataFrame:
    """Create a small DataFrame as a local relation, so reading it needs no Python worker."""
    return spark.createDataFrame(build_arrow_table(rows, schema), schema)
