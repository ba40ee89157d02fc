"""Provision a namespace with five empty star tables, and describe their schemas."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from claimstar.operators.frames import create_local_dataframe
from claimstar.schemas import BOOLEAN, LONG, STAR_TABLES, STRING, columns
from claimstar.warehouse.catalog import REQUIRED_COMMENT
from claimstar.warehouse.checks import compute_star_fingerprint
from claimstar.warehouse.store import Warehouse

_DESCRIPTION_SCHEMA = columns(
    tbl=STRING, column_name=STRING, ordinal=LONG, data_type=STRING, required=BOOLEAN
)


def provision_star(
    spark: SparkSession, namespace: str, location: str | None = None
) -> Warehouse:
    """Create the namespace if it does not exist and recreate its five star tables empty.

    This is idempotent. The fact table is dropped first and created last, so it never exists
    without its dimensions. Other tables in the namespace are not affected.
    """
    warehouse = Warehouse.create(spark, namespace, location)
    for table in reversed(STAR_TABLES):
        warehouse.namespace.drop(table)
    with warehouse.load() as load:
        for table in STAR_TABLES:
            load.reset(table)
    return warehouse


def describe_star(warehouse: Warehouse) -> DataFrame:
    """Return the catalog metadata for each column of the five tables, with its table's row count."""
    column_metadata = [
        (
            table.name,
            column.name,
            ordinal,
            column.dataType.simpleString(),
            column.metadata.get("comment") == REQUIRED_COMMENT,
        )
        for table in STAR_TABLES
        for ordinal, column in enumerate(
            warehouse.namespace.table(table).schema, start=1
        )
    ]
    row_counts = compute_star_fingerprint(warehouse.star()).selectExpr(
        "tbl", "row_count AS table_rows"
    )
    return create_local_dataframe(
        warehouse.spark, column_metadata, _DESCRIPTION_SCHEMA
    ).join(row_counts, "tbl")
