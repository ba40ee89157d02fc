"""Planning helpers based on Spark's size estimates. They affect performance, never results."""

from __future__ import annotations

from pyspark.sql import DataFrame

# Spark's default minimum input split size.
_MIN_SPLIT_BYTES = 4 * 2**20


def estimate_size_bytes(table: DataFrame) -> int:
    """Return the optimizer's size estimate, as in ``explain("cost")``, without running a job."""
    return int(table._jdf.queryExecution().optimizedPlan().stats().sizeInBytes())


def get_broadcast_threshold(table: DataFrame) -> int:
    """The ``spark.sql.autoBroadcastJoinThreshold`` of the table's session, in bytes."""
    return (
        table.sparkSession._jsparkSession.sessionState()
        .conf()
        .autoBroadcastJoinThreshold()
    )


def fits_broadcast(table: DataFrame) -> bool:
    """Return whether Spark would broadcast the table automatically, without a hint."""
    return estimate_size_bytes(table) <= get_broadcast_threshold(table)


def repartition_if_small(rows: DataFrame, partition_col: str) -> DataFrame:
    """Repartition a table with fewer input splits than cores, ahead of expensive per-row work.

    Larger tables are returned unchanged, so the shuffle never moves more than one split per core.
    Tables smaller than a single split are also unchanged.
    """
    num_cores = rows.sparkSession.sparkContext.defaultParallelism
    num_splits = estimate_size_bytes(rows) / _MIN_SPLIT_BYTES
    return (
        rows.repartition(num_cores, partition_col)
        if 1 <= num_splits < num_cores
        else rows
    )
