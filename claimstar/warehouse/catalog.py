"""Manage the catalog namespace and tables that expose a warehouse to SQL users.

Each table ``t`` is a view over an external Parquet table ``t_segments``. The view selects the
partitions that ``load_log`` lists as live, so one new log file updates all tables atomically. It
excludes the rows listed in ``t_superseded``, if the table has ever had superseded rows.
"""

from __future__ import annotations

import re
from collections.abc import Container, Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from claimstar.runtime.filesystem import make_folder
from claimstar.schemas import Table
from claimstar.warehouse.load_log import LOAD_LOG, live_segments_sql

REQUIRED_COMMENT = "required"


def _quote_sql_literal(text: str) -> str:
    return "'" + text.replace("\\", "\\\\").replace("'", "\\'") + "'"


def _format_columns_ddl(schema: StructType) -> str:
    return ", ".join(
        f"{column.name} {column.dataType.simpleString()}" for column in schema
    )


class Namespace:
    """A catalog namespace, such as ``claims`` or ``spark_catalog.claims``."""

    def __init__(self, spark: SparkSession, name: str):
        if not re.fullmatch(r"\w+(\.\w+)?", name, re.ASCII):
            raise ValueError(f"not a valid namespace: {name!r}")
        self.spark = spark
        self.name = name

    def create(self, location: str | None = None) -> None:
        """Create the namespace if it is missing, at ``location`` or in Spark's warehouse directory."""
        location_clause = f"LOCATION {_quote_sql_literal(location)}" if location else ""
        self.spark.sql(f"CREATE NAMESPACE IF NOT EXISTS {self.name} {location_clause}")

    def location(self) -> str:
        return self.spark.catalog.getDatabase(self.name).locationUri.rstrip("/")

    def has(self, table_name: str) -> bool:
        return self.spark.catalog.tableExists(f"{self.name}.{table_name}")

    def table(self, table: Table) -> DataFrame:
        """Read the table through the catalog, as a SQL query would."""
        return self.spark.table(f"{self.name}.{table.name}")

    def sql(self, query: str, **parameters: object) -> DataFrame:
        """Run a query with ``:name`` parameters, resolving unqualified tables in this namespace."""
        catalog = self.spark.catalog
        previous_namespace = (
            f"`{catalog.currentCatalog()}`.`{catalog.currentDatabase()}`"
        )
        self.spark.sql(f"USE {self.name}")
        try:
            return self.spark.sql(query, parameters)
        finally:
            self.spark.sql(f"USE {previous_namespace}")

    def declare_log(self, location: str) -> None:
        """Create the load log table, which every view reads, if it does not exist."""
        self._create_external(LOAD_LOG.name, LOAD_LOG, location)

    def declare(
        self,
        table: Table,
        location: str,
        log_location: str,
        has_superseded: bool = False,
    ) -> None:
        """Create the external table and its view, marking required columns with column comments.

        With ``has_superseded``, the view excludes superseded rows and replaces any existing view.
        """
        view_name = f"{self.name}.{table.name}"
        log_table = f"{self.name}.{LOAD_LOG.name}"
        self.declare_log(log_location)
        self._create_external(
            f"{table.name}_segments", table, location, "segment STRING"
        )
        columns_ddl = ", ".join(
            (
                f"{column} COMMENT '{REQUIRED_COMMENT}'"
                if column in table.required
                else column
            )
            for column in table.schema.names
        )
        anti_join_clause = (
            f"LEFT ANTI JOIN {self.name}.{table.superseded.name} AS old"
            f" ON old.{table.key} = own.{table.key} AND old.source = own.segment"
        )
        self.spark.sql(
            f"CREATE {'OR REPLACE' if has_superseded else ''} VIEW {view_name} ({columns_ddl}) AS"
            f" SELECT {', '.join(table.schema.names)} FROM {view_name}_segments AS own"
            f" {anti_join_clause if has_superseded else ''}"
            f" WHERE array_contains(({live_segments_sql(log_table, table)}), segment)"
        )

    def _create_external(
        self, name: str, table: Table, location: str, partition_ddl: str = ""
    ) -> None:
        if self.has(name):
            return
        make_folder(self.spark, location)
        self.spark.sql(
            f"CREATE TABLE {self.name}.{name} ({_format_columns_ddl(table.stored_schema)}) USING parquet"
            f" {f'PARTITIONED BY ({partition_ddl})' if partition_ddl else ''} LOCATION {_quote_sql_literal(location)}"
        )

    def is_declared(self, table: Table) -> bool:
        """Return whether the table exists and was created by :meth:`declare`, not another tool."""
        return self.has(table.name) and self.has(f"{table.name}_segments")

    def add_segments(self, table: Table, segment_names: Iterable[str]) -> None:
        if partition_specs := " ".join(
            f"PARTITION (segment = {_quote_sql_literal(name)})"
            for name in segment_names
        ):
            self.spark.sql(
                f"ALTER TABLE {self.name}.{table.name}_segments ADD IF NOT EXISTS {partition_specs}"
            )

    def keep_segments(self, table_name: str, segment_names: Container[str]) -> None:
        """Drop catalog partitions that are not in ``segment_names``, without deleting their files."""
        if not self.has(f"{table_name}_segments"):
            return
        segments_table = f"{self.name}.{table_name}_segments"
        partitions = self.spark.sql(f"SHOW PARTITIONS {segments_table}").collect()
        registered = (partition.removeprefix("segment=") for (partition,) in partitions)
        stale_specs = [
            f"PARTITION (segment = {_quote_sql_literal(name)})"
            for name in registered
            if name not in segment_names
        ]
        if stale_specs:
            self.spark.sql(
                f"ALTER TABLE {segments_table} DROP IF EXISTS {', '.join(stale_specs)}"
            )

    def follow_log(self, location: str) -> None:
        """Point the load log table at a new location, so SQL queries read the log from there."""
        if self.has(LOAD_LOG.name):
            log_table = f"{self.name}.{LOAD_LOG.name}"
            self.spark.sql(
                f"ALTER TABLE {log_table} SET LOCATION {_quote_sql_literal(location)}"
            )
            self.refresh()

    def drop(self, table: Table) -> None:
        """Drop the table if it exists, even if another tool created it."""
        qualified_name = f"{self.name}.{table.name}"
        if self.has(table.name):
            is_view = self.spark.catalog.getTable(qualified_name).tableType == "VIEW"
            self.spark.sql(f"DROP {'VIEW' if is_view else 'TABLE'} {qualified_name}")
        self.spark.sql(f"DROP TABLE IF EXISTS {qualified_name}_segments")

    def refresh(self) -> None:
        """Refresh the load log table so this session's SQL queries see the latest load."""
        if self.has(LOAD_LOG.name):
            self.spark.catalog.refreshTable(f"{self.name}.{LOAD_LOG.name}")
