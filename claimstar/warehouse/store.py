"""Warehouse storage with atomic multi-table commits.

A load writes its rows to new directories, called segments, and then commits them by adding one file
to the load log. Until then readers see the previous snapshot, so a job can fail at any point and be
rerun safely. Data files are immutable: a row is updated by appending its new version and marking
the old one as superseded. A warehouse supports one writer at a time.
"""

from __future__ import annotations

import logging
import threading
import uuid
from collections import Counter
from collections.abc import Iterator, Mapping, Sequence
from contextlib import contextmanager
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, concat, expr, lit

from claimstar.operators.frames import create_local_dataframe
from claimstar.runtime.filesystem import list_entry_names, resolve_hadoop_path
from claimstar.runtime.scratch import register_cleanup, new_scratch_path
from claimstar.runtime.session import map_concurrently
from claimstar.schemas import STAR_TABLES, STRING, Table, columns
from claimstar.warehouse.catalog import Namespace
from claimstar.warehouse.load_log import ADD, RESET, RETIRE, Entry, History, LoadLog
from claimstar.warehouse.star import Star

logger = logging.getLogger(__name__)

# Partition label for rows whose ``Table.set_apart`` column is not null.
APART = "apart"


class _WriteResult(NamedTuple):
    segment: str
    part: str | None
    row_count: int


def _row_and_null_count_exprs(table: Table) -> list[Column]:
    """Build aggregates for the row count (``rows``) and nulls per required column (``nulls``)."""
    null_counts = ", ".join(f"count_if({name} IS NULL)" for name in table.required)
    return [
        expr("count(*) AS rows"),
        expr(f"CAST(array({null_counts}) AS ARRAY<BIGINT>) AS nulls"),
    ]


def segment_load_no() -> Column:
    """Extract the load number from the ``segment`` column of :meth:`Snapshot.stored`."""
    return expr("CAST(substring(substring_index(segment, '-', 1), 5) AS BIGINT)")


class Warehouse:
    """Manages the stored tables of an existing namespace."""

    def __init__(self, spark: SparkSession, namespace: str):
        self.spark = spark
        self.namespace = Namespace(spark, namespace)
        self.location = self.namespace.location()
        self._log = LoadLog(spark, self.location)
        self._followed_log = self._log.folder
        self._own_folders: set[str] = set()

    @classmethod
    def create(
        cls, spark: SparkSession, namespace: str, location: str | None = None
    ) -> Warehouse:
        """Open a warehouse, creating the namespace if it does not exist.

        Tables that exist in storage but are missing from the catalog are registered again, so a
        warehouse persists across sessions without a metastore.
        """
        Namespace(spark, namespace).create(location)
        warehouse = cls(spark, namespace)
        history = warehouse.history()
        warehouse._follow_log()
        star_tables = {table.name: table for table in STAR_TABLES}
        latest_entries = {
            entry.tbl: entry for entry in history.summary().entries if entry.segment
        }
        for name in history.tables():
            if warehouse.namespace.has(name):
                continue
            if name in star_tables:
                warehouse._register(star_tables[name], history)
            elif name in latest_entries:
                schema = spark.read.parquet(
                    warehouse.folder_of(latest_entries[name])
                ).schema
                warehouse._register(Table(name, schema), history)
        return warehouse

    @classmethod
    def scratch(cls, spark: SparkSession) -> Warehouse:
        """Create an empty warehouse in shared storage, dropped when the scratch scope exits."""
        name = f"claimstar_{uuid.uuid4().hex}"
        warehouse = cls.create(spark, name, new_scratch_path(spark, "warehouse"))
        register_cleanup(lambda: spark.sql(f"DROP NAMESPACE {name} CASCADE"))
        return warehouse

    def history(self) -> History:
        return self._log.read()

    def snapshot(self) -> Snapshot:
        """Return a snapshot of the committed tables, isolated from later loads."""
        return Snapshot(self, self.history())

    def read(self, table: Table) -> DataFrame:
        return self.snapshot().read(table)

    def star(self) -> Star:
        """Return one snapshot's five star tables. Any may be a plain table from another tool."""
        snapshot = self.snapshot()

        def read_table(table: Table) -> DataFrame:
            if table.name in snapshot.history.tables() or not self.namespace.has(
                table.name
            ):
                return snapshot.read(table)
            return self.namespace.table(table)

        return Star(read_table if snapshot.history.loads else self.namespace.table)

    def has_loaded(self, label: str) -> bool:
        """Return whether the input with this label has already been loaded."""
        return self.history().has(label)

    def begin(self, label: str | None = None) -> Load:
        """Start a load. ``label`` identifies its input so that reruns can be detected."""
        return Load(self, self.history(), label)

    def publish(self, load: Load) -> None:
        """Commit all of the load's writes atomically."""
        if load.entries and self._log.is_full:
            self._summarise_log()
        self._follow_log()
        if load.tables:
            self._register_all(load.tables, load.history)
        if load.entries:
            self._log.append(load.entries)
            self._own_folders |= {
                self.folder_of(e) for e in load.entries if e.action == ADD
            }
            self.namespace.refresh()
        logger.info("rows loaded into %s: %s", self.namespace.name, load.loaded_rows)

    @contextmanager
    def load(self, label: str | None = None) -> Iterator[Load]:
        """Yield a load and commit it if the block exits without an exception."""
        load = self.begin(label)
        yield load
        self.publish(load)

    def folder_of(self, entry: Entry) -> str:
        """Return the path of a log entry's segment."""
        return f"{self.location}/{entry.tbl}/segment={entry.segment}"

    def retired_folders(self) -> list[str]:
        """List replaced segment paths and orphans of failed loads for a retention job to delete."""
        history = self.history()
        live_paths = {self.folder_of(entry) for entry in history.summary().entries}
        paths = (
            f"{self.location}/{table}/{name}"
            for table in history.tables()
            for name in list_entry_names(
                self.spark, f"{self.location}/{table}", "segment=load*"
            )
            if int(name.removeprefix("segment=load").partition("-")[0]) <= history.loads
        )
        return [path for path in paths if path not in live_paths]

    def free_own_retired(self) -> None:
        """Delete only the retired segment directories that this instance committed."""
        live_paths = {
            self.folder_of(entry) for entry in self.history().summary().entries
        }
        for path in self._own_folders - live_paths:
            file_system, hadoop_path = resolve_hadoop_path(self.spark, path)
            file_system.delete(hadoop_path, True)
        self._own_folders &= live_paths

    def _summarise_log(self) -> None:
        """Compact a full log into a new directory and unregister segments it never referenced."""
        history = self.history()
        if self._log.is_full:
            logged_segments = {entry.segment for entry in history.entries}
            for name in history.tables():
                self.namespace.keep_segments(name, logged_segments)
            self._own_folders &= set(map(self.folder_of, history.entries))
            self._log.summarise()

    def _follow_log(self) -> None:
        if self._followed_log != self._log.folder:
            self.namespace.follow_log(self._log.folder)
            self._followed_log = self._log.folder

    def _register_all(self, tables: Sequence[Table], history: History) -> None:
        """Register the tables concurrently, after any tables their views depend on."""
        self.namespace.declare_log(self._log.folder)
        dependency_names = {table.superseded.name for table in tables}
        dependencies = [table for table in tables if table.name in dependency_names]
        for batch in (
            dependencies,
            [table for table in tables if table not in dependencies],
        ):
            map_concurrently(
                self.spark, lambda table: self._register(table, history), batch
            )

    def _register(self, table: Table, history: History) -> None:
        segments = history.live(table)
        tombstone_segments = history.live(table.superseded)
        is_declared = self.namespace.is_declared(table)
        if (
            not is_declared
            or tombstone_segments
            and tombstone_segments[0].load_no == history.loads
        ):
            if tombstone_segments:
                self._register(table.superseded, history)
            table_path = f"{self.location}/{table.name}"
            self.namespace.declare(
                table, table_path, self._log.folder, bool(tombstone_segments)
            )
        to_add = (
            entry
            for entry in segments
            if not is_declared or entry.load_no == history.loads
        )
        self.namespace.add_segments(table, (entry.segment for entry in to_add))


class Snapshot:
    """A point-in-time view of a warehouse's tables."""

    def __init__(self, warehouse: Warehouse, history: History):
        self.warehouse = warehouse
        self.history = history

    def read(self, table: Table) -> DataFrame:
        """Read the columns in the table's schema. A table that was never loaded is empty."""
        return self.stored(table).selectExpr(*table.schema.names)

    def stored(
        self, table: Table, segments: Sequence[Entry] | None = None
    ) -> DataFrame:
        """Read the table, or the given segments, including lineage columns and ``segment``."""
        df = self._scan(
            table, self.history.live(table) if segments is None else segments
        )
        if not self.history.live(table.superseded):
            return df
        tombstones_df = self.read(table.superseded).toDF(table.key, "segment")
        return df.join(tombstones_df, tombstones_df.columns, "left_anti").select(
            *df.columns
        )

    def row_count(self, table: Table) -> int:
        """Return the table's row count from the log, without scanning data."""
        segments, tombstone_segments = map(self.history.live, (table, table.superseded))
        return sum(e.row_count for e in segments) - sum(
            e.row_count for e in tombstone_segments
        )

    def _scan(self, table: Table, segments: Sequence[Entry]) -> DataFrame:
        spark = self.warehouse.spark
        schema = columns(table.stored_schema, segment=STRING)
        paths = [self.warehouse.folder_of(entry) for entry in segments]
        if not paths:
            return create_local_dataframe(spark, [], schema)
        return (
            spark.read.schema(schema)
            .option("basePath", self._folder(table))
            .parquet(*paths)
        )

    def _folder(self, table: Table) -> str:
        return f"{self.warehouse.location}/{table.name}"


class Load(Snapshot):
    """A multi-table transaction. It reads its own writes; other readers see them after commit.

    ``required_nulls`` counts the nulls written so far to each required ``table.column``.
    Different tables may be written from different threads.
    """

    def __init__(self, warehouse: Warehouse, history: History, label: str | None):
        super().__init__(warehouse, history)
        self.label = label
        self.load_no = history.loads + 1
        self.entries: list[Entry] = []
        self.tables: list[Table] = []
        self.required_nulls: Counter[str] = Counter()
        self._recording = threading.Lock()

    @property
    def loaded_rows(self) -> dict[str, int]:
        """Number of rows written so far, per table."""
        counts = {table.name: 0 for table in self.tables}
        for entry in self.entries:
            counts[entry.tbl] += entry.row_count
        return counts

    def replace(
        self, table: Table, rows: DataFrame, partition_expr: Column | None = None
    ) -> int:
        """Overwrite the table with ``rows``, which may be derived from the table itself."""
        self._empty(table)
        return self._add(table, self._write(table, rows, partition_expr))

    def append(
        self, table: Table, rows: DataFrame, partition_expr: Column | None = None
    ) -> int:
        """Append ``rows``, matching columns by name, and return the row count.

        ``partition_expr`` is a low-cardinality string expression of letters, digits and hyphens.
        Each value gets its own segment, which a later load can replace independently.
        """
        results = self._write(table, rows, partition_expr)
        return self._add(table, [result for result in results if result.row_count])

    def replace_all(self, table_dfs: Mapping[Table, DataFrame]) -> list[int]:
        """:meth:`replace` several tables concurrently and return their row counts in order."""
        return map_concurrently(
            self.warehouse.spark, lambda item: self.replace(*item), table_dfs.items()
        )

    def append_all(self, table_dfs: Mapping[Table, DataFrame]) -> list[int]:
        """:meth:`append` to several tables concurrently and return added row counts in order."""
        return map_concurrently(
            self.warehouse.spark, lambda item: self.append(*item), table_dfs.items()
        )

    def added(self, table: Table) -> DataFrame:
        """Return the rows this load added to the table, including lineage columns."""
        segments = [
            entry for entry in self.history.live(table) if entry.load_no == self.load_no
        ]
        return self._scan(table, segments).drop("segment")

    def revise(self, table: Table, old: DataFrame, new: DataFrame) -> None:
        """Write tombstones for ``old`` and append ``new``, without modifying existing files.

        ``old`` must hold the key and ``segment`` of distinct rows from :meth:`stored`.
        """
        tombstones_df = old.selectExpr(table.key, "segment AS source")
        self.append_all({table.superseded: tombstones_df, table: new})

    def rewrite(
        self,
        table: Table,
        segments: Sequence[Entry],
        rows: DataFrame,
        partition_expr: Column | None = None,
    ) -> int:
        """Replace the given segments with ``rows``, which may be derived from them."""
        self.retire(table, segments)
        return self.append(table, rows, partition_expr)

    def retire(self, table: Table, segments: Sequence[Entry]) -> None:
        """Logically delete whole segments from the table and drop their tombstones."""
        self._record(table, [(RETIRE, entry.segment, entry.part) for entry in segments])
        if segments and (tombstone_segments := self.history.live(table.superseded)):
            is_live = col("source").isin(
                [entry.segment for entry in self.history.live(table)]
            )
            self.rewrite(
                table.superseded,
                tombstone_segments,
                self.read(table.superseded).filter(is_live),
            )

    def reset(self, table: Table) -> None:
        """Truncate the table and clear its record of loaded input labels."""
        self._empty(table)
        self._record(table, [(RESET,)])

    def _empty(self, table: Table) -> None:
        for target in (table, *filter(self.history.live, table.companions)):
            self.retire(target, self.history.live(target))

    def _record(self, table: Table, changes: list[tuple]) -> None:
        entries = [
            Entry(self.load_no, self.label, table.name, *change) for change in changes
        ]
        with self._recording:
            self.entries = self.entries + entries
            self.history = self.history.then(entries)
            if table not in self.tables:
                self.tables.append(table)

    def _add(self, table: Table, results: list[_WriteResult]) -> int:
        self._record(table, [(ADD, *result) for result in results])
        return sum(result.row_count for result in results)

    def _counted(self, table: Table, rows: int, nulls: list[int]) -> int:
        """Record null counts from :func:`_row_and_null_count_exprs` and return the row count."""
        null_counts = {
            f"{table.name}.{name}": count for name, count in zip(table.required, nulls)
        }
        with self._recording:
            self.required_nulls += Counter(null_counts)
        return rows

    def _write(
        self, table: Table, rows: DataFrame, partition_expr: Column | None
    ) -> list[_WriteResult]:
        """Write new segments, named uniquely to avoid collisions with a failed load's output."""
        rows = table.conform(rows)
        if table.clustered_by:
            rows = rows.orderBy(table.clustered_by)
        name = f"load{self.load_no}-{uuid.uuid4().hex[:16]}"
        if partition_expr is not None:
            return self._write_parts(table, rows, f"{name}-", partition_expr)
        if table.set_apart:
            return self._write_apart(table, rows, name)
        observation = Observation()
        rows.observe(observation, *_row_and_null_count_exprs(table)).write.parquet(
            f"{self._folder(table)}/segment={name}"
        )
        return [_WriteResult(name, None, self._counted(table, **observation.get))]

    def _write_apart(
        self, table: Table, rows: DataFrame, name: str
    ) -> list[_WriteResult]:
        segment_expr = expr(
            f"IF({table.set_apart} IS NULL, '{name}', '{name}-{APART}')"
        )
        counts = self._write_by(
            table, rows, segment_expr, apart=F.count(table.set_apart)
        )
        results = [
            _WriteResult(name, None, counts["rows"] - counts["apart"]),
            _WriteResult(f"{name}-{APART}", APART, counts["apart"]),
        ]
        return [result for result in results if result.row_count]

    def _write_parts(
        self, table: Table, rows: DataFrame, prefix: str, partition_expr: Column
    ) -> list[_WriteResult]:
        self._write_by(
            table, rows, concat(lit(prefix), coalesce(partition_expr, lit("none")))
        )
        spark = self.warehouse.spark
        table_path = self._folder(table)
        paths = [
            f"{table_path}/{name}"
            for name in list_entry_names(spark, table_path, f"segment={prefix}*")
        ]
        if not paths:
            return []
        schema = columns(table.stored_schema, segment=STRING)
        written_df = (
            spark.read.schema(schema).option("basePath", table_path).parquet(*paths)
        )
        row_counts = sorted(written_df.groupBy("segment").count().collect())
        return [
            _WriteResult(segment, segment.removeprefix(prefix), count)
            for segment, count in row_counts
        ]

    def _write_by(
        self, table: Table, rows: DataFrame, segment_expr: Column, **extra_aggs: Column
    ) -> dict:
        """Write rows partitioned by segment; return row and null counts plus ``extra_aggs``."""
        observation = Observation()
        extra_exprs = (agg.alias(name) for name, agg in extra_aggs.items())
        observed_df = rows.withColumn("segment", segment_expr).observe(
            observation, *_row_and_null_count_exprs(table), *extra_exprs
        )
        observed_df.write.parquet(self._folder(table), "append", partitionBy="segment")
        metrics = observation.get
        self._counted(table, metrics["rows"], metrics["nulls"])
        return metrics
