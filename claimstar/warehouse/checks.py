"""Data quality checks for the star schema constraints that Parquet does not enforce.

The checks accept a stored star after a load, or a draft built from the feeds before one. Both
checks also have a variant that predicts the result from the feeds' per-id counts, without joins.
"""

from __future__ import annotations

from collections.abc import Iterable, Mapping
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import explode, expr

from claimstar.operators.frames import create_local_dataframe, drop_nulls, union_all
from claimstar.schemas import (
    FACT_CLAIMS,
    FEED_DIMENSIONS,
    FEED_BY_TABLE,
    FOREIGN_KEYS,
    LONG,
    NATURAL_KEY_BY_FEED,
    STAR_TABLES,
    STRING,
    Table,
    columns,
)
from claimstar.sources.feeds import Feeds, read_feeds
from claimstar.warehouse.star import Star

_UNIQUE_KEYS = [(table, table.key) for table in STAR_TABLES]
_UNIQUE_KEYS += [
    (table, NATURAL_KEY_BY_FEED[feed]) for table, feed in FEED_BY_TABLE.items()
]
_DATE_COLUMN_BY_KEY = {
    "admit_date_key": "admit_date",
    "discharge_date_key": "discharge_date",
}


class TableAudit(NamedTuple):
    """A table's counts of all rows, rows with a null required column, and nulls per such column."""

    total_rows: int
    bad_rows: int
    null_rows: dict[str, int]


def _count_required_nulls(star: Star) -> DataFrame:
    """Return one row per table with ``tbl`` and the :class:`TableAudit` fields, in one scan each."""

    def count_nulls(table: Table) -> DataFrame:
        any_null_sql = " OR ".join(f"{name} IS NULL" for name in table.required)
        null_counts_sql = ", ".join(
            f"'{name}', count_if({name} IS NULL)" for name in table.required
        )
        return star.table(table).selectExpr(
            f"'{table.name}' AS tbl",
            "count(*) AS total_rows",
            f"count_if({any_null_sql}) AS bad_rows",
            f"map({null_counts_sql}) AS null_rows",
        )

    return union_all(map(count_nulls, STAR_TABLES))


def required_column_check(star: Star) -> DataFrame:
    """Count the nulls in each required column. Empty strings do not count as null."""
    return _count_required_nulls(star).selectExpr(
        "tbl", "explode(null_rows) AS (column_name, null_rows)"
    )


def audit_star(star: Star) -> dict[str, TableAudit]:
    """Run the required-column check eagerly and return the five audits, keyed by table name."""
    return {
        name: TableAudit(*counts)
        for name, *counts in _count_required_nulls(star).collect()
    }


def get_failed_columns(audits: Mapping[str, TableAudit]) -> dict[str, int]:
    """Return null counts keyed by ``table.column`` for the required columns that contain nulls."""
    return {
        f"{table}.{column}": null_count
        for table, audit in audits.items()
        for column, null_count in sorted(audit.null_rows.items())
        if null_count
    }


def compute_star_fingerprint(star: Star) -> DataFrame:
    """Compute each table's ``row_count`` and ``key_sum`` to distinguish versions of a star."""
    return union_all(
        star.table(table).selectExpr(
            f"'{table.name}' AS tbl",
            "count(*) AS row_count",
            f"coalesce(sum({table.key}), 0) AS key_sum",
        )
        for table in STAR_TABLES
    )


def _find_duplicate_keys(star: Star, keys: Iterable[tuple[Table, str]]) -> DataFrame:
    """Return one violation per duplicated value in each key column. The columns must share a type."""
    key_values = union_all(
        drop_nulls(star.table(table), key).selectExpr(
            f"'{key}' AS key", f"{key} AS value"
        )
        for table, key in keys
    )
    duplicates = key_values.groupBy("key", "value").count().filter("count > 1")
    return duplicates.selectExpr(
        "'duplicate_' || key AS check_name", "1L AS violations"
    )


def _find_orphan_keys(star: Star) -> DataFrame:
    """Count fact rows per foreign key value missing from its dimension. Nulls count as orphans."""
    fact_key_counts = (
        star.fact.unpivot([], list(FOREIGN_KEYS), "key", "value")
        .groupBy("key", "value")
        .count()
    )
    dimension_keys = union_all(
        star.attributes(key).selectExpr(f"'{key}' AS key", f"{key} AS value")
        for key in FOREIGN_KEYS
    )
    orphans = fact_key_counts.join(dimension_keys, ["key", "value"], "left_anti")
    return orphans.selectExpr("'orphan_' || key AS check_name", "count AS violations")


def _sum_violations(violation_dfs: list[DataFrame]) -> DataFrame:
    """Sum the violations per key check, reporting zero for checks that found none."""
    check_names = [f"duplicate_{key}" for _, key in _UNIQUE_KEYS] + [
        f"orphan_{key}" for key in FOREIGN_KEYS
    ]
    zero_counts = create_local_dataframe(
        violation_dfs[0].sparkSession,
        [(name, 0) for name in check_names],
        columns(check_name=STRING, violations=LONG),
    )
    all_counts = union_all([zero_counts, *violation_dfs])
    return all_counts.groupBy("check_name").agg(F.sum("violations").alias("violations"))


def key_integrity_check(star: Star) -> DataFrame:
    """Count duplicate surrogate and natural keys per table, and orphans per foreign key."""
    violation_dfs = [_find_orphan_keys(star)]
    for data_type in (LONG, STRING):
        same_type_keys = [
            (table, key)
            for table, key in _UNIQUE_KEYS
            if table.schema[key].dataType == data_type
        ]
        violation_dfs.append(_find_duplicate_keys(star, same_type_keys))
    return _sum_violations(violation_dfs)


def _count_id_violations(feeds: Feeds) -> DataFrame:
    """Count duplicated natural keys and unmatched claims for each dimension ``key``.

    Claims and dimension rows are counted per id in a single aggregation, so partial aggregation
    reduces a hot key to one row per task.
    """
    id_exprs = {
        table: f"'{table.key}', STRING({NATURAL_KEY_BY_FEED[FEED_BY_TABLE[table]]})"
        for table in FEED_DIMENSIONS
    }
    claim_ids_sql = (
        f"stack({len(id_exprs)}, {', '.join(id_exprs.values())}) AS (key, id)"
    )
    dimension_id_dfs = (
        feeds[FEED_BY_TABLE[table]].selectExpr(
            f"stack(1, {id_expr}) AS (key, id)", "true AS listed"
        )
        for table, id_expr in id_exprs.items()
    )
    return (
        drop_nulls(union_all(dimension_id_dfs), "id")
        .unionByName(feeds.claims.selectExpr(claim_ids_sql, "false AS listed"))
        .groupBy("key", "id")
        .agg(
            expr("count_if(listed) AS listings"), expr("count_if(NOT listed) AS claims")
        )
        .groupBy("key")
        .agg(
            expr("count_if(listings > 1) AS repeated_ids"),
            expr("sum(IF(listings = 0, claims, 0)) AS unmatched_claims"),
        )
    )


def predict_required_nulls(feeds: Feeds) -> DataFrame:
    """Predict the result of :func:`required_column_check` after a refresh from these feeds.

    The surrogate keys and date dimension values that a load generates are never null.
    """

    def count_feed_nulls(table: Table) -> DataFrame:
        feed_df = feeds[FEED_BY_TABLE[table]]
        source_columns = {
            name: _DATE_COLUMN_BY_KEY.get(name, name) for name in table.required
        }
        count_exprs = (
            f"'{target}', count_if({source} IS NULL)"
            for target, source in source_columns.items()
            if source in feed_df.columns
        )
        null_counts = feed_df.selectExpr(f"map({', '.join(count_exprs)}) AS nulls")
        return null_counts.selectExpr(
            f"'{table.name}' AS tbl", "explode(nulls) AS (column_name, rows)"
        )

    zero_count_rows = [
        (table.name, name, 0) for table in STAR_TABLES for name in table.required
    ]
    zero_counts = create_local_dataframe(
        feeds.claims.sparkSession,
        zero_count_rows,
        columns(tbl=STRING, column_name=STRING, rows=LONG),
    )
    unmatched_counts = _count_id_violations(feeds).selectExpr(
        f"'{FACT_CLAIMS.name}' AS tbl", "key AS column_name", "unmatched_claims AS rows"
    )
    all_counts = union_all(
        [zero_counts, unmatched_counts, *map(count_feed_nulls, FEED_BY_TABLE)]
    )
    return all_counts.groupBy("tbl", "column_name").agg(
        F.sum("rows").alias("null_rows")
    )


def predict_key_violations(feeds: Feeds) -> DataFrame:
    """Predict the result of :func:`key_integrity_check` after a refresh from these feeds.

    Generated surrogate keys are unique, and the date dimension covers every non-null claim date.
    """
    when_clauses = " ".join(
        f"WHEN '{table.key}' THEN '{NATURAL_KEY_BY_FEED[FEED_BY_TABLE[table]]}'"
        for table in FEED_DIMENSIONS
    )
    id_checks_sql = f"'duplicate_' || CASE key {when_clauses} END, repeated_ids, 'orphan_' || key, unmatched_claims"
    null_date_exprs = (
        f"'orphan_{key}', count_if({column} IS NULL)"
        for key, column in _DATE_COLUMN_BY_KEY.items()
    )
    duplicate_claims = (
        drop_nulls(feeds.claims, "claim_id")
        .groupBy("claim_id")
        .count()
        .filter("count > 1")
    )
    violation_dfs = [
        _count_id_violations(feeds).selectExpr(f"stack(2, {id_checks_sql})"),
        feeds.claims.selectExpr(f"map({', '.join(null_date_exprs)}) AS nulls").select(
            explode("nulls")
        ),
        duplicate_claims.selectExpr("'duplicate_claim_id'", "1L"),
    ]
    return _sum_violations(
        [df.toDF("check_name", "violations") for df in violation_dfs]
    )


def run_required_column_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the nulls that the feeds would load into each of the star's required columns."""
    return predict_required_nulls(read_feeds(spark, data_dir))


def run_key_integrity_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count duplicate keys in the star's tables and orphaned foreign keys in the fact table."""
    return predict_key_violations(read_feeds(spark, data_dir))
