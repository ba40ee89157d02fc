"""DataFrame utilities shared by the corpus operators."""

from __future__ import annotations

import uuid
from collections.abc import Callable, Iterator, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    broadcast,
    coalesce,
    col,
    lit,
    spark_partition_id,
    xxhash64,
)
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import DataType

from claimstar.llm.columnar import SLICE_BYTES, slice_by_size
from claimstar.runtime.scratch import materialize, new_scratch_path, scratch_scope

_MAX_BATCH_BYTES_CONF = "spark.sql.execution.arrow.maxBytesPerBatch"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def private_name(prefix: str) -> str:
    """Generate a temporary column name that avoids collisions with the caller's columns."""
    return f"_{prefix}_{uuid.uuid4().hex[:8]}"


def sliced_udf(
    func: Callable[[pa.Array], pa.Array],
    return_type: str,
    size_func: Callable[[pa.Array], pa.Array] | None = None,
) -> Callable[[Column | str], Column]:
    """Create an Arrow UDF that applies ``func`` to slices of whole values, a few megabytes each.

    ``size_func`` estimates the size of non-string values. The UDF is marked non-deterministic only
    to stop Spark from evaluating it twice when its result is used in a filter.

    By default Spark sends Python batches of up to 64 MB and holds several copies off-heap. Unless
    the session already sets that limit, this lowers it to the size of a few slices.
    """
    conf = SparkSession.active().conf
    if conf.get(_MAX_BATCH_BYTES_CONF, None) is None:
        conf.set(_MAX_BATCH_BYTES_CONF, 4 * SLICE_BYTES)
    spark_type = DataType.fromDDL(return_type)
    arrow_type = to_arrow_type(spark_type)

    def apply(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            for chunk in slice_by_size(
                batch, size_func(batch) if size_func else pc.binary_length(batch)
            ):
                yield func(chunk).cast(arrow_type)

    return arrow_udf(apply, spark_type).asNondeterministic()


def with_struct_fields(df: DataFrame, struct: Column) -> DataFrame:
    """Add each field of ``struct`` as a top-level column, replacing any with the same name."""
    struct_col = private_name("fields")
    struct_df = df.withColumn(struct_col, struct)
    fields = {
        field: struct_df[struct_col][field]
        for field in struct_df.schema[struct_col].dataType.names
    }
    return struct_df.withColumns(fields).drop(struct_col)


def materialize_and_clean_up(
    spark: SparkSession, build: Callable[[], DataFrame]
) -> DataFrame:
    """Materialize the result of ``build`` and delete its intermediate scratch tables."""
    path = new_scratch_path(spark, "result")
    with scratch_scope():
        result_df = build()
        result_df.write.parquet(path)
    return spark.read.schema(result_df.schema).parquet(path)


def running_total(
    df: DataFrame,
    group_key: Column,
    order_by: Sequence[Column | str],
    amount: Column,
    output_col: str,
) -> DataFrame:
    """Add ``output_col``: the sum of ``amount`` over preceding rows with the same ``group_key``.

    This is like a windowed running sum, but a group can span any number of tasks. Rows are
    range-partitioned, sorted, summed within each partition and materialized. A group that continues
    from earlier partitions is then offset by its total from those partitions. Ties in ``order_by``
    are ordered arbitrarily.
    """
    group_col, partition_col, amount_col, carry_col = map(
        private_name, ("group", "range", "amount", "carry")
    )
    partitioned_df = (
        df.drop(output_col)
        .withColumn(group_col, xxhash64(group_key.isNull(), group_key))
        .withColumn(amount_col, coalesce(amount.cast("long"), lit(0)))
        .repartitionByRange(group_col, *order_by)
        .sortWithinPartitions(group_col, *order_by)
        .withColumns(
            {partition_col: spark_partition_id(), output_col: lit(0).cast("long")}
        )
    )

    def add_prefix_sums(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        current_group, group_total = None, 0
        for batch in filter(len, batches):
            groups = batch[group_col].to_numpy()
            amounts = batch[amount_col].to_numpy()
            prefix_sums = np.cumsum(amounts) - amounts
            is_group_start = np.append(True, groups[1:] != groups[:-1])
            prefix_sums -= prefix_sums[is_group_start][np.cumsum(is_group_start) - 1]
            prefix_sums[groups == current_group] += group_total
            current_group = groups[-1]
            group_total = prefix_sums[-1] + amounts[-1]
            yield batch.set_column(
                batch.schema.get_field_index(output_col),
                output_col,
                pa.array(prefix_sums),
            )

    local_sums_df = materialize(
        partitioned_df.mapInArrow(add_prefix_sums, partitioned_df.schema.toNullable()),
        "ranges",
    )
    carry_window = (
        Window.partitionBy(group_col)
        .orderBy(partition_col)
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    carry_df = (
        local_sums_df.groupBy(group_col, partition_col)
        .agg(F.sum(amount_col).alias(amount_col))
        .select(
            group_col,
            partition_col,
            F.sum(amount_col).over(carry_window).alias(carry_col),
        )
        .where(col(carry_col).isNotNull())
    )
    # Safe to broadcast: at most one row per partition, regardless of row and group counts.
    return (
        local_sums_df.join(broadcast(carry_df), [group_col, partition_col], "left")
        .withColumn(output_col, col(output_col) + coalesce(carry_col, lit(0)))
        .drop(group_col, partition_col, amount_col, carry_col)
    )


def bounded_sample(df: DataFrame, key: str, max_rows: int, seed: int = 0) -> DataFrame:
    """Return a deterministic sample of up to ``max_rows`` rows with the lowest ``key`` hashes.

    A hash threshold filters rows during the scan to keep the final sort small.
    """
    normalized_hash = xxhash64(lit(seed), key) / 2.0**64 + 0.5
    fraction = (2 * max_rows + 100) / max(df.count(), 1)
    return (
        df.where(normalized_hash <= fraction)
        .orderBy(normalized_hash, key)
        .limit(max_rows)
    )
