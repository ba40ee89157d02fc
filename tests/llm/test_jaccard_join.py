"""Tests that the Jaccard similarity join matches a brute-force all-pairs comparison."""

import random
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest

from claimstar.llm import metric_join, voronoi
from claimstar.llm.jaccard_join import jaccard_join, remove_near_duplicates
from claimstar.llm.jobs import run_jaccard_components
from claimstar.llm.metric_join import RegionSize, join_regions
from claimstar.llm.shingles import Similarity
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    assert_job_matches_its_sql,
    make_docs,
    generate_words,
    make_df,
    with_conflicting_columns,
)
from tests.support import collect_sorted_rows


def make_shingles(text, width):
    words = (text or "").encode().lower().split()
    starts = range(max(len(words) - width + 1, min(len(words), 1)))
    return {tuple(words[start : start + width]) for start in starts}


def build_adjacency_matrix(sets, percent):
    adjacency = [
        [bool(a) and 100 * len(a & b) >= percent * len(a | b) for b in sets]
        for a in sets
    ]
    return np.array(adjacency) & ~np.eye(len(sets), dtype=bool)


def label_connected_components(adjacency):
    reachable = adjacency | np.eye(len(adjacency), dtype=bool)
    for _ in range(len(adjacency).bit_length()):
        reachable = reachable.astype(float) @ reachable > 0
    return reachable.argmax(axis=1)


def make_near_duplicates(count, words, max_edits, seed):
    """Return ``count`` copies of a generated text, each with up to ``max_edits`` words replaced."""
    rng = random.Random(seed)
    original = generate_words(words, seed)
    texts = []
    for copy_index in range(count):
        edited = list(original)
        for position in rng.sample(range(words), rng.randint(1, max_edits)):
            edited[position] = f"edit{copy_index}"
        texts.append(" ".join(edited))
    return texts


def make_sliding_window_texts(count, words, seed):
    """Return sliding windows over one text: a near-duplicate chain whose ends need not overlap."""
    all_words = generate_words(words + 2 * count, seed)
    return [" ".join(all_words[2 * n : 2 * n + words]) for n in range(count)]


def test_shingle_counts_match_reference():
    texts = [*EDGE_CASE_TEXTS, "a b c", "A b C a B c a", "É é é é"]
    for width in (1, 3, 5):
        sets = Similarity(width).sets(pa.array(texts))
        assert list(map(len, sets)) == [
            len(make_shingles(text, width)) for text in texts
        ]


@pytest.mark.parametrize("percent", [30, 50, 80, 90, 100])
def test_signature_filter_keeps_pairs_at_similarity_threshold(percent):
    similarity = Similarity(percent=percent)
    rng = np.random.default_rng(percent)
    for n_shared in [*range(1, 300), 1023, 1024, 4000]:
        n_differing = n_shared * (100 - percent) // percent
        values = rng.integers(-(2**63), 2**63 - 1, n_shared + n_differing)
        for n_left_only in {0, n_differing // 2, n_differing}:
            left = values[: n_shared + n_left_only]
            right = values[n_left_only:]
            unmatched = np.setdiff1d(
                similarity.signatures(left), similarity.signatures(right)
            )
            assert len(unmatched) < similarity.signatures_to_isolate(len(left))
            assert len(similarity.signatures(left)) >= similarity.signatures_to_isolate(
                len(left)
            )


def test_pivots_prune_most_comparisons_without_missing_edges(monkeypatch):
    similarity = Similarity(3, 90)
    texts = make_sliding_window_texts(400, 150, seed=1)
    comparison_counts = []
    intersections = voronoi.intersections

    def intersections_spy(left, right):
        comparison_counts.append(len(left) * len(right))
        return intersections(left, right)

    monkeypatch.setattr(voronoi, "intersections", intersections_spy)
    sets = similarity.sets(pa.array(texts))
    indices = np.arange(len(texts))
    expected = build_adjacency_matrix([make_shingles(text, 3) for text in texts], 90)
    assert (voronoi.link_matrix(sets, indices, indices, similarity) == expected).all()
    assert sum(comparison_counts) < len(texts) ** 2 / 3

    bipartite = voronoi.link_matrix(sets, indices[::2], indices[1::2], similarity)
    assert (bipartite == expected & (indices[:, None] % 2 != indices % 2)).all()


def test_intersections_count_both_common_and_rare_shingles():
    rng = np.random.default_rng(0)
    sets = [np.unique(rng.zipf(1.2, 3000)) for _ in range(70)]
    expected = [[len(np.intersect1d(a, b)) for b in sets[30:]] for a in sets[:30]]
    assert voronoi.intersections(sets[:30], sets[30:]).tolist() == expected


@pytest.fixture
def final_regions(spark, monkeypatch):
    """Provide a helper that joins regions, each given as a list of texts.

    The helper checks the result against brute force and returns the final region sizes.
    """
    similarity = Similarity(3, 90)
    sizes = []
    join_in_tasks = metric_join._join_in_tasks

    def join_in_tasks_spy(members, similarity):
        sizes.extend(size for _, size in members.groupBy("region").count().collect())
        return join_in_tasks(members, similarity)

    def join_and_verify(*regions, max_size=RegionSize(sets=40)):
        texts = [text for region in regions for text in region]
        region_ids = [
            region_id for region_id, region in enumerate(regions) for _ in region
        ]
        sets = similarity.sets(pa.array(texts))
        rows = [
            (region_ids[n], n, 1 + n % 2, shingles.tolist())
            for n, shingles in enumerate(sets)
        ]
        df = make_df(
            spark, rows, "region long, node long, copies long, shingles array<long>"
        )
        degrees = Counter()
        actual_adjacency = np.zeros((len(texts), len(texts)), bool)
        for node, root, count in join_regions(df, similarity, max_size).collect():
            degrees[node] += count
            actual_adjacency[node, root] = actual_adjacency[root, node] = True

        expected_adjacency = build_adjacency_matrix(
            [make_shingles(text, 3) for text in texts], 90
        )
        assert [degrees[n] for n in range(len(texts))] == (
            expected_adjacency @ [row[2] for row in rows]
        ).tolist()
        assert (
            label_connected_components(actual_adjacency)
            == label_connected_components(expected_adjacency)
        ).all()
        return sizes

    monkeypatch.setattr(metric_join, "_join_in_tasks", join_in_tasks_spy)
    return join_and_verify


def with_unique_suffixes(words, count, length):
    """Return ``count`` copies of a text, each with ``length`` unique words appended."""
    return [
        " ".join(words + [f"e{length}-{n}-{i}" for i in range(length)])
        for n in range(count)
    ]


def test_splits_oversized_regions_without_double_counting_edges(final_regions):
    assert (
        max(
            final_regions(
                make_sliding_window_texts(200, 150, seed=2),
                make_near_duplicates(150, 120, 3, seed=3),
            )
        )
        <= 60
    )


def test_tight_cluster_is_joined_without_pairwise_comparisons(final_regions):
    # Sharing 95 of 100 shingles puts each copy exactly half the join radius from the original.
    assert (
        final_regions(with_unique_suffixes([f"w{n}" for n in range(97)], 400, 5)) == []
    )


def test_core_is_replicated_once_to_join_with_few_outliers(final_regions):
    words = [f"w{n}" for n in range(97)]
    core = with_unique_suffixes(words, 300, 1) + with_unique_suffixes(words, 200, 5)
    sizes = final_regions(
        core + with_unique_suffixes(words, 4, 6) + with_unique_suffixes(words, 4, 12)
    )
    assert max(sizes) <= 60
    assert sum(sizes) < 2 * len(core)


def test_extracts_cores_iteratively_when_pivots_cannot_separate_clusters(
    final_regions, as_if_huge
):
    words = [f"w{n}" for n in range(110)]
    cluster_specs = [
        (words[:100], 150, 2),
        (words[4:104], 100, 1),
        (words[7:107], 80, 3),
    ]
    assert (
        max(
            final_regions(
                [text for spec in cluster_specs for text in with_unique_suffixes(*spec)]
            )
        )
        <= 60
    )


def test_cluster_split_by_pivots_is_joined_across_region_boundary(
    final_regions, monkeypatch
):
    sides, core_links = set(), metric_join._core_links

    def core_links_spy(classified_df):
        sides.update(
            side for (side,) in classified_df.filter("in_core").select("side").collect()
        )
        return core_links(classified_df)

    monkeypatch.setattr(metric_join, "_core_links", core_links_spy)
    clusters = [
        with_unique_suffixes([f"{prefix}{n}" for n in range(80)], 70, 1)
        for prefix in "abcde"
    ]
    final_regions([text for cluster in clusters for text in cluster])
    assert sides == {-1, 0, 1}


def test_joins_sets_that_individually_exceed_region_size_limit(final_regions):
    words = [f"w{n}" for n in range(97)]
    texts = [
        text for length in (1, 7, 30) for text in with_unique_suffixes(words, 1, length)
    ]
    assert max(final_regions(texts, max_size=RegionSize(shingles=50))) <= len(texts)


def test_edge_cases_duplicates_chains_and_shared_passages_match_brute_force(
    spark, as_if_huge
):
    passage = " ".join(generate_words(60, 4))
    long_text = generate_words(30_000, 5)
    words = [f"w{n}" for n in range(12)]
    texts = [
        *EDGE_CASE_TEXTS,
        *EDGE_CASE_TEXTS,
        "TWO\nWORDS",
        *(" ".join(words[:count]) for count in (12, 11, 10)),
        " ".join(long_text),
        " ".join(long_text[500:]),
        *make_sliding_window_texts(30, 60, seed=6),
        *make_near_duplicates(25, 80, 3, seed=7),
        *["a text with many exact copies"] * 40,
        *(f"{passage} {' '.join(generate_words(2 + n, 100 + n))}" for n in range(20)),
    ]
    docs = with_conflicting_columns(
        make_docs(spark, texts), "n_shingles", "id", "size", "tag", "text_key"
    )
    sets = [make_shingles(text, 3) for text in texts]
    adjacency = build_adjacency_matrix(sets, 90)
    expected = zip(
        range(len(texts)),
        map(len, sets),
        label_connected_components(adjacency),
        adjacency.sum(axis=1),
    )
    assert collect_sorted_rows(jaccard_join(docs, Similarity(3, 90))) == list(expected)


def test_deduplication_keeps_one_row_per_component_with_null_or_duplicate_ids(spark):
    near_duplicates = make_near_duplicates(3, 200, 1, seed=8)
    other_text = " ".join(generate_words(50, 9))
    texts = [*near_duplicates, other_text, other_text, "alone", "", None]
    ids = [None, 7, 5, 3, 3, None, 1, 2]
    deduplicated_df = remove_near_duplicates(
        with_conflicting_columns(make_docs(spark, texts, ids), "leader")
    )
    assert collect_sorted_rows(deduplicated_df, "doc_id", "text", "leader") == [
        (doc_id, text, "theirs")
        for doc_id, text in [
            (1, ""),
            (2, None),
            (3, other_text),
            (5, near_duplicates[2]),
            (None, "alone"),
        ]
    ]


def test_join_includes_duplicate_rows_and_null_ids(spark):
    docs = make_docs(spark, ["a b", "a b", "a b", "c"], ids=[4, 4, None, None])
    expected = [(4, 1, 4, 2), (4, 1, 4, 2), (None, 1, 4, 2), (None, 1, None, 0)]
    assert collect_sorted_rows(jaccard_join(docs)) == expected


def test_empty_input_returns_no_components(spark):
    assert jaccard_join(make_docs(spark, [])).collect() == []


def test_job_matches_reference_sql(spark, medium_dir):
    assert_job_matches_its_sql(spark, run_jaccard_components, medium_dir)
