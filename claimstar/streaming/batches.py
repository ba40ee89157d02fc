"""File stream sources and exactly-once micro-batch loads into the warehouse.

Claims can arrive months late and must still be processed, so no watermark could safely evict
state. The jobs therefore keep their state in warehouse tables rather than on executors. Each
micro-batch is one load, which commits a job's state and output atomically.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator, Sequence
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, date_sub
from pyspark.sql.streaming import StreamingQuery

from claimstar.runtime.filesystem import count_entries
from claimstar.runtime.scratch import new_scratch_path, scratch_scope
from claimstar.schemas import SOURCE_SCHEMAS
from claimstar.sources.feeds import read_source, source_path
from claimstar.warehouse.load_log import stream_label
from claimstar.warehouse.loads import merge_small_segments
from claimstar.warehouse.store import Load, Warehouse


def read_source_stream(
    spark: SparkSession,
    folder: str,
    source_name: str,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Stream Parquet files from ``folder`` using the named source's schema."""
    options = {"maxFilesPerTrigger": files_per_batch} if files_per_batch else {}
    return (
        spark.readStream.schema(SOURCE_SCHEMAS[source_name])
        .options(**options)
        .parquet(folder)
    )


@contextmanager
def replayed(
    spark: SparkSession,
    data_dir: str,
    source_name: str,
    cols: Sequence[str] = ("*",),
    num_batches: int = 3,
) -> Iterator[DataFrame]:
    """Replay ``cols`` of a source table as a stream of several micro-batches, to backfill a job.

    The table is streamed in place if it has at least ``num_batches`` files. Otherwise it is split
    into smaller files in a scratch folder that is removed when the context exits.
    """
    with scratch_scope():
        source_df = read_source(spark, data_dir, source_name).select(*cols)
        folder, num_files = source_path(data_dir, source_name), len(
            source_df.inputFiles()
        )
        if num_files < num_batches:
            folder, rows_per_file = new_scratch_path(spark, "replay"), math.ceil(
                source_df.count() / num_batches
            )
            source_df.write.option("maxRecordsPerFile", rows_per_file).parquet(folder)
            num_files = count_entries(spark, folder, "*.parquet")
        yield read_source_stream(
            spark, folder, source_name, math.ceil(num_files / num_batches)
        ).select(*cols)


def filter_to_lookback(
    history: DataFrame, date_col: str, batch_dates: DataFrame, days: int = 0
) -> DataFrame:
    """Keep rows whose ``date_col`` is on or after the batch's earliest date minus ``days``.

    The date filter enables Parquet file skipping, so a batch scans only as much history as its
    lateness requires.
    """
    cutoff = batch_dates.toDF("day").agg(date_sub(F.min("day"), days))
    return history.filter(col(date_col) >= cutoff.scalar())


def start_micro_batch_load(
    stream: DataFrame,
    warehouse: Warehouse,
    job_name: str,
    stage_batch: Callable[[Load, DataFrame], object],
    every: str | None = None,
) -> StreamingQuery:
    """Start a streaming query that commits one warehouse load per micro-batch.

    The query stops after processing all available data, or runs indefinitely if ``every`` sets a
    trigger interval such as ``"5 minutes"``. Its checkpoint is stored alongside the warehouse
    tables. Spark may replay the last batch on restart, so the load log is used to skip batches
    that are already committed.
    """

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        # The query id is stable for the life of a checkpoint. Batch ids restart with a new one.
        query_id = warehouse.spark.sparkContext.getLocalProperty(
            "sql.streaming.queryId"
        )
        label = stream_label(f"{job_name} {query_id}", batch_id)
        if warehouse.has_loaded(label):
            return
        with scratch_scope(), warehouse.load(label) as load:
            stage_batch(load, batch_df)
        for table in load.tables:
            merge_small_segments(warehouse, table)

    trigger = {"processingTime": every} if every else {"availableNow": True}
    return (
        stream.writeStream.foreachBatch(process_batch)
        .option("checkpointLocation", f"{warehouse.location}/_streams/{job_name}")
        .trigger(**trigger)
        .start()
    )
