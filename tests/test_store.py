"""Tests that loads commit atomically across tables, for both library and SQL readers."""

import uuid
from pathlib import Path
from unittest.mock import Mock
from urllib.parse import urlparse

import pytest
from pyspark.errors import SparkRuntimeException
from pyspark.sql.functions import col, expr

from claimstar.operators.frames import create_local_dataframe
from claimstar.runtime.scratch import materialize, new_scratch_path, scratch_scope
from claimstar.schemas import LONG, STRING, Table, columns
from claimstar.warehouse.loads import merge_small_segments, truncate_and_load
from claimstar.warehouse.store import Warehouse
from tests.support import collect_sorted_rows

NAMES = Table(
    "names", columns(id=LONG, first=STRING, last=STRING), lineage=columns(source=STRING)
)
NUMBERS = Table("numbers", columns(id=LONG))


def seen(warehouse, table):
    """Return the table's sorted rows, asserting that library and SQL reads match."""
    rows = collect_sorted_rows(warehouse.read(table))
    assert (
        collect_sorted_rows(warehouse.namespace.sql(f"SELECT * FROM {table.name}"))
        == rows
    )
    return rows


def test_truncate_and_load_matches_columns_by_name_and_overwrites_rows(
    spark, warehouse
):
    initial_df = create_local_dataframe(
        spark, [(n, "x", "y") for n in range(3)], NAMES.schema
    )
    assert truncate_and_load(warehouse, NAMES, initial_df) == 3
    reordered_df = spark.sql(
        "SELECT 'b' AS last, 'a' AS first, INT(7) AS id, 's' AS source"
    )
    assert truncate_and_load(warehouse, NAMES, reordered_df) == 1
    assert seen(warehouse, NAMES) == [(7, "a", "b")]
    assert warehouse.namespace.table(NAMES).dtypes == initial_df.dtypes
    assert truncate_and_load(warehouse, NAMES, initial_df.limit(0)) == 0
    assert seen(warehouse, NAMES) == []


def test_load_counts_nulls_in_required_columns_even_when_resumed(spark, warehouse):
    people = Table("people", NAMES.schema, required=("id", "first", "last"))
    df = create_local_dataframe(
        spark, [(1, None, ""), (2, None, "b"), (None, "a", "b")], NAMES.schema
    )
    interrupted = warehouse.begin("same")
    resumed = warehouse.begin("same")
    partitioned = warehouse.begin()
    assert interrupted.replace_all({people: df, NUMBERS: spark.range(2)}) == [3, 2]
    assert (
        resumed.replace(people, df)
        == partitioned.replace(people, df, col("first"))
        == 3
    )
    for load in (interrupted, resumed, partitioned):
        assert load.required_nulls == {"people.id": 1, "people.first": 2}


def test_load_raises_on_missing_column(spark, warehouse):
    with pytest.raises(ValueError, match="first"):
        truncate_and_load(warehouse, NAMES, spark.range(1))


def test_failed_load_leaves_tables_unchanged(spark, warehouse):
    truncate_and_load(warehouse, NUMBERS, spark.range(1))
    failing_df = spark.range(1).selectExpr(
        "id", "STRING(raise_error('lost')) AS first", "'' AS last"
    )
    with pytest.raises(SparkRuntimeException), warehouse.load() as load:
        load.replace(NUMBERS, spark.range(5, 7))
        assert collect_sorted_rows(load.read(NUMBERS)) == [(5,), (6,)]
        load.replace(NAMES, failing_df)
    assert seen(warehouse, NUMBERS) == [(0,)]


def test_overwriting_table_from_itself_preserves_snapshot_isolation(spark, warehouse):
    truncate_and_load(warehouse, NUMBERS, spark.range(2))
    snapshot = warehouse.snapshot()
    truncate_and_load(
        warehouse, NUMBERS, warehouse.read(NUMBERS).selectExpr("id + 10 AS id")
    )
    assert seen(warehouse, NUMBERS) == [(10,), (11,)]
    assert collect_sorted_rows(snapshot.read(NUMBERS)) == [(0,), (1,)]
    (retired_dir,) = warehouse.retired_folders()
    assert collect_sorted_rows(spark.read.parquet(retired_dir)) == [(0,), (1,)]


def test_single_partition_can_be_overwritten(spark, warehouse):
    parity = expr("IF(id % 2 = 0, 'even', 'odd')")
    with warehouse.load() as load:
        assert load.replace(NUMBERS, spark.range(4), parity) == 4
    with warehouse.load() as load:
        load.retire(
            NUMBERS,
            [entry for entry in load.history.live(NUMBERS) if entry.part == "odd"],
        )
        load.append(NUMBERS, spark.range(9, 10), parity)
    assert seen(warehouse, NUMBERS) == [(0,), (2,), (9,)]
    assert warehouse.snapshot().row_count(NUMBERS) == 3


def test_compaction_merges_small_segments_and_preserves_batch_history(spark, warehouse):
    for start, end in [(0, 10), (10, 11), (11, 13)]:
        with warehouse.load(f"from {start}") as load:
            load.append(NUMBERS, spark.range(start, end))
    assert merge_small_segments(warehouse, NUMBERS, at_least=3, small_rows=5) == 0
    assert merge_small_segments(warehouse, NUMBERS, at_least=2, small_rows=5) == 3
    assert [entry.row_count for entry in warehouse.history().live(NUMBERS)] == [10, 3]
    assert seen(warehouse, NUMBERS) == [(n,) for n in range(13)]
    assert warehouse.has_loaded("from 10")


def test_row_level_changes_are_visible_to_all_readers_and_survive_compaction(
    spark, warehouse
):
    truncate_and_load(
        warehouse,
        NAMES,
        create_local_dataframe(spark, [(n, "a", "") for n in range(3)], NAMES.schema),
    )
    base_files = set(warehouse.read(NAMES).inputFiles())
    for first_name in ("b", "c"):
        with warehouse.load() as load:
            updates_df = create_local_dataframe(
                spark, [(1, first_name, "")], NAMES.schema
            )
            load.revise(NAMES, load.stored(NAMES).filter("id > 0"), updates_df)
        expected = [(0, "a", ""), (1, first_name, "")]
        assert seen(warehouse, NAMES) == expected
    assert base_files < set(warehouse.read(NAMES).inputFiles())
    attached = Warehouse.create(
        spark, f"attached_{uuid.uuid4().hex}", warehouse.location
    )
    assert (
        collect_sorted_rows(attached.namespace.sql("SELECT id, first, last FROM names"))
        == expected
    )

    assert merge_small_segments(warehouse, NAMES, at_least=2, small_rows=2) == 1
    assert seen(warehouse, NAMES) == expected
    assert warehouse.snapshot().row_count(NAMES) == 2


def test_uncommitted_log_file_is_ignored(spark, warehouse):
    truncate_and_load(warehouse, NUMBERS, spark.range(1))
    (log_file,) = Path(urlparse(warehouse.location).path, "load_log").glob("*.parquet")
    log_file.with_name("_draft-of-a-killed-job").write_bytes(log_file.read_bytes()[:50])
    restarted = Warehouse(spark, warehouse.namespace.name)
    truncate_and_load(restarted, NUMBERS, spark.range(5, 6))
    assert seen(warehouse, NUMBERS) == [(5,)]


def test_ad_hoc_sql_binds_parameters_and_preserves_current_database(spark, warehouse):
    truncate_and_load(warehouse, NUMBERS, spark.range(5))
    result_df = warehouse.namespace.sql("SELECT id FROM numbers WHERE id > :low", low=3)
    assert spark.catalog.currentDatabase() == "default"
    assert collect_sorted_rows(result_df) == [(4,)]


def test_namespace_must_be_valid_identifier(spark):
    with pytest.raises(ValueError, match="namespace"):
        Warehouse.create(spark, "two words")


def test_scratch_path_requires_checkpoint_dir_on_cluster():
    def make_unconfigured_session(master):
        session = Mock(sparkContext=Mock(master=master))
        session.conf.get.return_value = None
        session.sparkContext.getCheckpointDir.side_effect = [None, "file:/chosen"]
        return session

    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        new_scratch_path(make_unconfigured_session("yarn"), "test")
    assert new_scratch_path(make_unconfigured_session("local[2]"), "test").startswith(
        "file:/chosen/"
    )


def test_scratch_scope_drops_only_its_own_tables(spark):
    outer_df = materialize(spark.range(1))
    with scratch_scope():
        scratch_warehouse = Warehouse.scratch(spark)
        truncate_and_load(scratch_warehouse, NUMBERS, outer_df)
        files = [
            Path(urlparse(uri).path) for uri in materialize(spark.range(1)).inputFiles()
        ]
        assert all(
            file.is_relative_to(spark.conf.get("spark.checkpoint.dir"))
            for file in files
        )
    assert not any(file.exists() for file in files)
    assert not spark.catalog.databaseExists(scratch_warehouse.namespace.name)
    assert collect_sorted_rows(outer_df) == [(0,)]
