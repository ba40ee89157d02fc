"""Tests that mixing fills each source's budget exactly, using full epochs and then a partial one."""

import math
from collections import defaultdict
from fractions import Fraction
from itertools import cycle

import pytest
from pyspark.sql.functions import expr

from claimstar.llm.jobs import run_source_mix
from claimstar.llm.mixing import (
    mix_sources,
    repeat_documents,
    assign_cyclic_weights,
    word_count,
)
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    make_docs,
    write_data_dir,
    prose,
    make_df,
    with_conflicting_columns,
)
from tests.support import collect_sorted_rows

DOC_SIZES_SCHEMA = "doc_id long, source string, size long"
WEIGHTS_SCHEMA = "source string, weight double"


def allocate_source_targets(sizes, weights):
    """Return each source's target size, iteratively redistributing any excess over three epochs."""
    targets, remaining = dict.fromkeys(sizes, Fraction(0)), Fraction(
        sum(sizes.values())
    )
    while remaining and (
        below_cap := [name for name in sizes if targets[name] < 3 * sizes[name]]
    ):
        for name in below_cap:
            targets[name] += (
                remaining * weights[name] / sum(weights[other] for other in below_cap)
            )
        remaining = sum(max(targets[name] - 3 * sizes[name], 0) for name in sizes)
        targets = {name: min(targets[name], 3 * sizes[name]) for name in sizes}
    return targets


def assert_exact_mix(result):
    by_source = defaultdict(list)
    for row in result:
        by_source[row.source].append(row)
    names = sorted(by_source, key=lambda name: (name is None, name))
    sizes = {name: sum(row.size for row in by_source[name]) for name in names}
    for name, target in allocate_source_targets(
        sizes, dict(zip(names, cycle([5, 2, 1])))
    ).items():
        rows, epochs = by_source[name], int(target + Fraction(1, 2)) // max(
            sizes[name], 1
        )
        assert {row.source_size for row in rows} == {sizes[name]}
        assert rows[0].target == pytest.approx(float(target))
        assert sum(row.taken for row in rows) == math.floor(rows[0].target + 0.5)
        assert all(
            epochs * row.size <= row.taken <= min(epochs + 1, 3) * row.size
            for row in rows
        )
        assert sum(row.taken % row.size > 0 for row in rows if row.size) <= 1


def test_job_meets_exact_source_targets_on_sample(spark, medium_dir):
    assert_exact_mix(run_source_mix(spark, medium_dir).collect())


def test_redistributes_targets_across_skewed_tiny_empty_and_null_sources(
    spark, as_if_huge, tmp_path
):
    sources = (
        ["hot"] * 200 + ["Zed", "", "￿", "😀", None] * 6 + ["long", "empty", "empty"]
    )
    texts = [prose(5 + n % 40, n) for n in range(230 - len(EDGE_CASE_TEXTS))]
    texts += [*EDGE_CASE_TEXTS, prose(9000, 0), None, ""]
    data_dir = write_data_dir(
        tmp_path, documents=make_docs(spark, texts, sources=sources)
    )
    result = sorted(run_source_mix(spark, data_dir).collect())
    assert [row.size for row in result] == [
        len((text or "").encode().split()) for text in texts
    ]
    assert_exact_mix(result)


def test_sampling_depends_on_seed_but_not_partitioning(spark):
    docs = make_df(spark, [(n, "a", 10) for n in range(60)], DOC_SIZES_SCHEMA)
    weights_df = make_df(spark, [("a", 1.0)], WEIGHTS_SCHEMA)
    baseline, repartitioned, reseeded = (
        collect_sorted_rows(
            mix_sources(df, weights_df, budget=305, seed=seed), "doc_id", "taken"
        )
        for df, seed in [(docs, 0), (docs.repartition(5), 0), (docs, 1)]
    )
    assert baseline == repartitioned != reseeded
    assert sorted(taken for _, taken in baseline) == [0] * 29 + [5] + [10] * 30


def test_duplicate_rows_split_partial_epoch_and_unweighted_sources_get_zero_budget(
    spark, as_if_huge
):
    rows = [(None, "a", 10)] * 3 + [(1, "a", None), (2, "unlisted", 5), (3, "small", 1)]
    docs = with_conflicting_columns(
        make_df(spark, rows, DOC_SIZES_SCHEMA), "taken", "key", "lot", "place", "_salt"
    )
    weights_df = make_df(
        spark, [("a", 1.0), ("small", 1.0), ("absent", 9.0)], WEIGHTS_SCHEMA
    )
    mixed_df = mix_sources(docs, weights_df, budget=45)
    assert collect_sorted_rows(mixed_df, "doc_id", "target", "taken", "key") == [
        (1, 42.0, 0, "theirs"),
        (2, 0.0, 0, "theirs"),
        (3, 3.0, 3, "theirs"),
        *[(None, 42.0, 14, "theirs")] * 3,
    ]


def test_repeats_documents_per_epoch_and_truncates_last_at_word_boundary(spark):
    docs = make_docs(spark, [" one\ttwo\n three ", "left out", "", None])
    mixed_df = docs.withColumns(
        {"size": word_count("text"), "taken": expr("if(doc_id = 0, 5, 0)")}
    )
    expected = [(0, " one\ttwo\n three "), (1, " one\ttwo")]
    assert collect_sorted_rows(repeat_documents(mixed_df), "epoch", "text") == expected


def test_empty_input_returns_empty_mix(spark):
    docs = make_df(spark, [], DOC_SIZES_SCHEMA)
    assert mix_sources(docs, assign_cyclic_weights(docs, [1])).collect() == []
