"""Tests for Hilbert curve nearest neighbour search against a brute-force baseline."""

from itertools import product
from pathlib import Path
from unittest.mock import Mock

import numpy as np
import pytest

from claimstar.llm import curve_search
from claimstar.llm.curve_search import SearchConfig, nearest_neighbours
from claimstar.llm.hilbert import hilbert_keys
from claimstar.llm.jobs import run_nearest_embeddings
from tests.llm.corpus import read_sample_rows, make_df, with_conflicting_columns
from tests.support import collect_sorted_rows

EMBEDDINGS_SCHEMA = "vec_id long, embedding array<float>"
FEW_CURVES = SearchConfig(curves=8)


def compute_recall(result, vectors, query_ids, k):
    """Check the ranks, ordering and scores in ``result``, then return recall@k."""
    hits = 0
    for query_id in query_ids:
        neighbours = [row for row in result if row[0] == query_id]
        scores = {
            vec_id: float(np.sum(vectors[query_id] * vectors[vec_id]))
            for vec_id in vectors
        }
        expected_ids = sorted(
            set(vectors) - {query_id}, key=lambda vec_id: (-scores[vec_id], vec_id)
        )[:k]
        assert [rank for _, rank, _, _ in neighbours] == list(range(1, k + 1))
        assert neighbours == sorted(neighbours, key=lambda row: (-row[3], row[2]))
        assert [row[3] for row in neighbours] == pytest.approx(
            [scores[row[2]] for row in neighbours], 1e-12
        )
        hits += len({row[2] for row in neighbours} & set(expected_ids))
    return hits / (k * len(query_ids))


@pytest.mark.parametrize("axes, bits", [(1, 4), (2, 4), (3, 3), (5, 2)])
def test_hilbert_curve_visits_each_cell_once_in_unit_steps(axes, bits):
    cells = np.array(list(product(range(2**bits), repeat=axes)))
    keys = hilbert_keys(cells.T, bits)
    assert sorted(keys) == list(range(len(cells)))
    assert (np.abs(np.diff(cells[np.argsort(keys)], axis=0)).sum(axis=1) == 1).all()


def test_job_recall_is_at_least_90_percent(spark, large_dir):
    rows = read_sample_rows(large_dir, "embeddings")
    vectors = {row["vec_id"]: np.array(row["embedding"]) for row in rows}
    result_df = run_nearest_embeddings(spark, large_dir)
    assert [dtype for _, dtype in result_df.dtypes] == [
        "bigint",
        "int",
        "bigint",
        "double",
    ]
    assert (
        compute_recall(
            collect_sorted_rows(result_df),
            vectors,
            [n for n in vectors if n % 20 == 0],
            20,
        )
        >= 0.9
    )


def test_clustered_vectors_with_varied_norms_and_duplicates_use_small_window(
    spark, monkeypatch
):
    rng = np.random.default_rng(0)
    points = rng.normal(size=(100, 32)).repeat(30, axis=0)
    points += 0.2 * rng.normal(size=points.shape)
    points *= rng.uniform(0.8, 1.2, (3000, 1)) / np.linalg.norm(
        points, axis=1, keepdims=True
    )
    points[1::3] = points[1]
    vectors = dict(enumerate(points.astype(np.float32).astype(float)))
    df = make_df(
        spark,
        [(n, vector.tolist()) for n, vector in vectors.items()],
        EMBEDDINGS_SCHEMA,
    )
    search_spy = Mock(side_effect=curve_search._search_windows)
    monkeypatch.setattr(curve_search, "_search_windows", search_spy)
    config = SearchConfig(calibration_queries=50)
    result = collect_sorted_rows(
        nearest_neighbours(df, df.filter("vec_id % 20 = 0"), 5, config)
    )
    assert compute_recall(result, vectors, range(0, 3000, 20), 5) >= 0.9
    _, _, window, _ = search_spy.call_args.args
    assert search_spy.call_count == 1
    assert window < 50


def test_tuning_adds_curves_only_when_total_cost_decreases():
    gaps = np.random.default_rng(0).exponential(size=(4000, 32)) ** 2
    for scale, expected in [(100, 8), (10_000_000, 32)]:
        scaled_gaps = (gaps * scale).astype(int)
        n_curves, window = curve_search._tune_search_params(
            scaled_gaps, 0.05, 20, SearchConfig()
        )
        assert n_curves == expected
        assert (
            np.mean(scaled_gaps[:, :n_curves].min(axis=1) <= window)
            >= SearchConfig().recall
        )


def test_merges_results_from_multiple_passes(spark, monkeypatch):
    points = (
        np.random.default_rng(1).normal(size=(2000, 8)).astype(np.float32).astype(float)
    )
    df = make_df(spark, list(enumerate(points.tolist())), EMBEDDINGS_SCHEMA)
    search_spy = Mock(side_effect=curve_search._search_windows)
    monkeypatch.setattr(curve_search, "_search_windows", search_spy)
    monkeypatch.setattr(curve_search, "_SCORES_PER_COPY", 0)
    config = SearchConfig(curves=7, curves_per_pass=2, min_window=1)
    result = collect_sorted_rows(
        nearest_neighbours(df, df.filter("vec_id % 20 = 0"), 5, config)
    )
    assert search_spy.call_count > 1
    assert compute_recall(result, dict(enumerate(points)), range(0, 2000, 20), 5) >= 0.9


def test_ignores_invalid_vectors_and_breaks_ties_by_smaller_id(spark):
    invalid_vectors = [
        None,
        [],
        [0.0, 0.0],
        [1.0, None],
        [float("nan"), 1.0],
        [float("inf"), 1.0],
    ]
    rows = [
        (0, [1.0, 1.0]),
        (1, [2.0]),
        (2, [0.0, 2.0]),
        (2, [0.0, 2.0]),
        (3, [-1.0, 0.0]),
    ]
    rows += [
        (3, [-5.0, 0.0]),
        (None, [9.0, 9.0]),
        *enumerate(invalid_vectors, start=10),
    ]
    df = with_conflicting_columns(
        make_df(spark, rows, EMBEDDINGS_SCHEMA), "score", "id", "vector", "rank"
    )
    result_df = nearest_neighbours(
        df, df.filter("vec_id = 0 OR vec_id >= 10"), 20, FEW_CURVES
    )
    assert collect_sorted_rows(result_df) == [
        (0, 1, 1, 2.0),
        (0, 2, 2, 2.0),
        (0, 3, 3, -1.0),
    ]


def test_search_leaves_only_its_result_in_checkpoint_dir(spark):
    checkpoint_dir = Path(spark.conf.get("spark.checkpoint.dir"))
    paths_before = set(checkpoint_dir.glob("claimstar-*"))
    df = make_df(spark, [(0, [1.0, 0.0]), (1, [2.0, 1.0])], EMBEDDINGS_SCHEMA)
    result_df = nearest_neighbours(df, df, 1, FEW_CURVES)
    assert len(set(checkpoint_dir.glob("claimstar-*")) - paths_before) == 1
    assert collect_sorted_rows(result_df) == [(0, 1, 1, 2.0), (1, 1, 0, 2.0)]


def test_returns_no_neighbours_for_empty_or_single_row_input(spark):
    empty_df = make_df(spark, [], EMBEDDINGS_SCHEMA)
    single_row_df = make_df(spark, [(0, [1.0])], EMBEDDINGS_SCHEMA)
    for df, queries_df in [
        (empty_df, empty_df),
        (empty_df, single_row_df),
        (single_row_df, empty_df),
        (single_row_df, single_row_df),
    ]:
        assert nearest_neighbours(df, queries_df, 3, FEW_CURVES).collect() == []
