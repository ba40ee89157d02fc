"""Tests for the Arrow and DataFrame helpers shared by the corpus operators."""

import subprocess
import sys
from collections import Counter

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from hypothesis import given
from hypothesis import strategies as st
from pyspark import cloudpickle
from pyspark.sql.functions import col

from claimstar.llm import columnar
from claimstar.llm.frames import bounded_sample, running_total, sliced_udf
from claimstar.llm.line_rules import QualityRules
from tests.llm.corpus import make_df
from tests.support import collect_sorted_rows, session_settings


@given(
    st.lists(st.none() | st.text("ab é \t\n\x0b\x0c\r\x1c", max_size=12), max_size=6)
)
def test_splits_words_on_ascii_whitespace(texts):
    words = columnar.Words.of(pa.array(["sliced off", *texts], pa.string())[1:])
    actual = columnar.list_array(
        words.vocabulary.take(words.ids), words.offsets
    ).to_pylist()
    assert actual == [
        [word.decode() for word in (text or "").encode().split()] for text in texts
    ]


def test_slice_by_size_preserves_rows_and_order():
    sizes = pa.array([None, 1, 5 * columnar.SLICE_BYTES, 3, columnar.SLICE_BYTES, 0])
    slices = list(columnar.slice_by_size(pa.array(range(6)), sizes))
    assert len(slices) == 3
    assert pa.concat_arrays(slices).to_pylist() == list(range(6))


def test_composite_keys_avoid_overflow_collisions():
    columns = np.array([0, 2**32, 2**32, 0]), np.array(
        [2**32 - 1, 2**32 - 1, 0, 2**32 - 1]
    )
    keys = columnar.composite_keys(*columns)
    assert len(set(keys)) == 3 and keys[0] == keys[3]


def test_iter_sorted_groups_merges_groups_across_batches():
    batches = [pa.record_batch({"key": keys}) for keys in ([1, 2], [2], [2, 3])]
    groups = [
        group["key"].to_pylist()
        for group in columnar.iter_sorted_groups(batches, "key")
    ]
    assert groups == [[1], [2, 2, 2], [3]]


def test_running_total_accumulates_per_group_across_partitions_and_batches(spark):
    rows = [
        (n, ["hot", "hot", None, f"cold {n % 7}"][n % 4], n % 5 or None)
        for n in range(400)
    ]
    expected, totals = [], Counter()
    for n, group, amount in rows:
        expected.append((n, totals[group]))
        totals[group] += amount or 0
    small_batch_conf = {
        "spark.sql.adaptive.coalescePartitions.enabled": "false",
        "spark.sql.execution.arrow.maxRecordsPerBatch": "7",
    }
    with session_settings(spark, small_batch_conf):
        df = make_df(spark, rows, "n long, group string, amount int")
        result_df = running_total(df, col("group"), ["n"], col("amount"), "before")
        assert len(result_df.inputFiles()) == 8
        assert collect_sorted_rows(result_df, "n", "before") == expected


def test_bounded_sample_is_independent_of_partitioning(spark):
    first_df, second_df = (
        bounded_sample(spark.range(0, 5000, 1, n_partitions), "id", 20)
        for n_partitions in (1, 7)
    )
    assert (
        collect_sorted_rows(first_df) == collect_sorted_rows(second_df)
        and first_df.count() == 20
    )


def test_pickled_task_runs_without_package_installed(tmp_path):
    script = "import pickle, pyarrow, sys; pickle.load(sys.stdin.buffer)(pyarrow.array(['a b']))"
    pickled_func = cloudpickle.dumps(QualityRules().apply)
    subprocess.run(
        [sys.executable, "-I", "-c", script],
        input=pickled_func,
        cwd=tmp_path,
        check=True,
    )


def test_sliced_udf_limits_arrow_batch_size_unless_already_configured(spark):
    conf_key = "spark.sql.execution.arrow.maxBytesPerBatch"
    with session_settings(spark, {conf_key: "123456b"}):
        sliced_udf(pc.utf8_length, "int")
        assert spark.conf.get(conf_key) == "123456b"
    spark.conf.unset(conf_key)
    sliced_udf(pc.utf8_length, "int")
    assert spark.conf.get(conf_key) == str(4 * columnar.SLICE_BYTES)
