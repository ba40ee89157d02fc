"""Test graph and similarity operators, and the jobs that use them, against brute-force results."""

import random
from collections import Counter, defaultdict
from datetime import date
from itertools import combinations

import numpy as np
import pytest

from claimstar.jobs import get_reference_sql
from claimstar.operators import neighbours, skew
from claimstar.operators.communities import detect_communities
from claimstar.operators.components import connected_components
from claimstar.operators.frames import create_local_dataframe
from claimstar.operators.itemsets import find_frequent_itemsets
from claimstar.operators.pagerank import pagerank
from claimstar.plans.networks import transfers
from claimstar.plans.networks.diagnoses import run_similar_hospitals
from claimstar.plans.networks.regions import (
    detect_referral_regions,
    run_referral_regions,
    build_shared_patient_edges,
    shared_visits,
)
from claimstar.plans.networks.transfers import (
    run_transfer_hub_rank,
    run_transfer_networks,
)
from claimstar.schemas import LONG, columns
from claimstar.sources.feeds import read_feeds
from tests.support import (
    assert_matches_sql,
    make_feeds,
    collect_sorted_rows,
    connect_duckdb,
    write_tables,
)

ENTRIES_SCHEMA = columns(id=LONG, feature=LONG, weight=LONG)


def make_nodes_df(spark, nodes):
    return create_local_dataframe(
        spark, [(node,) for node in nodes], columns(node=LONG)
    )


def test_connected_components_of_long_chain_star_and_isolated_node(spark):
    chain = random.Random(3).sample(range(400), 400)
    edges = [
        *zip(chain, chain[1:]),
        *((700, leaf) for leaf in range(500, 700)),
        (-1, -1),
    ]
    nodes_df = make_nodes_df(spark, [*range(-1, 400), *range(500, 701)])
    components_df = connected_components(
        nodes_df, create_local_dataframe(spark, edges * 2, columns(a=LONG, b=LONG))
    )
    assert Counter(collect_sorted_rows(components_df, "component", "size")) == {
        (-1, 1): 1,
        (0, 400): 400,
        (500, 201): 201,
    }


def solve_pagerank(nodes, edges):
    node_index = {node: n for n, node in enumerate(nodes)}
    transitions = np.zeros((len(nodes), len(nodes)))
    for source, target, weight in edges:
        transitions[node_index[target], node_index[source]] = weight
    transitions[:, transitions.sum(axis=0) == 0] = 1
    coefficients = np.eye(len(nodes)) - 0.85 * transitions / transitions.sum(axis=0)
    return dict(
        zip(
            nodes, np.linalg.solve(coefficients, np.full(len(nodes), 0.15 / len(nodes)))
        )
    )


def test_pagerank_handles_hub_dangling_nodes_and_closed_cycles(spark, as_if_huge):
    edges = [(0, leaf, leaf) for leaf in range(1, 60)] + [
        (leaf, 0, 1) for leaf in range(1, 40)
    ]
    edges += [(1, 60, 5), (60, 61, 1), (61, 60, 1), (2, 62, 9)]
    edges += [(62 + n, 62 + (n + 1) % 7, 1) for n in range(7)]
    edges_df = create_local_dataframe(
        spark, edges, columns(source=LONG, target=LONG, weight=LONG)
    )
    scores = dict(pagerank(make_nodes_df(spark, range(70)), edges_df).collect())
    assert scores == pytest.approx(solve_pagerank(range(70), edges), rel=1e-3)


def check_hub_scores(spark, data_dir):
    conn = connect_duckdb(data_dir)
    edges = conn.sql("""SELECT a.provider_id, b.provider_id, count(DISTINCT patient_id)
        FROM claims a JOIN claims b USING (patient_id)
        WHERE a.provider_id <> b.provider_id AND b.admit_date - a.discharge_date IN (0, 1)
        GROUP BY ALL""").fetchall()
    nodes = conn.sql("SELECT list_distinct(list(provider_id)) FROM claims").fetchall()[
        0
    ][0]
    result_rows = collect_sorted_rows(run_transfer_hub_rank(spark, data_dir))
    scores = {node: score for node, _, score in result_rows}
    assert scores == pytest.approx(solve_pagerank(nodes, edges), rel=1e-3)
    assert sum(scores.values()) == pytest.approx(1)
    for node, incoming, _ in result_rows:
        assert incoming == sum(weight for _, target, weight in edges if target == node)


@pytest.mark.parametrize("data_dir", ["medium_dir", "awkward_dir"], indirect=True)
def test_hub_scores_match_exact_pagerank_of_transfer_graph(spark, data_dir):
    check_hub_scores(spark, data_dir)


def make_visit(patient_id, provider_id, day):
    dates = dict.fromkeys(("admit_date", "discharge_date"), date(2024, 1, day))
    return {"patient_id": patient_id, "provider_id": provider_id} | dates


@pytest.mark.parametrize("alike", [1, 30])
def test_two_placeholder_patients_give_exact_graphs_without_pairing_all_hospitals(
    spark, tmp_path, monkeypatch, alike
):
    monkeypatch.setattr(skew, "ROWS_PER_SALT", 4)
    hospitals = range(8 * alike)
    claims = [
        make_visit("unknown", provider, provider % 4 * 3 + day)
        for provider in hospitals
        for day in (1, 2, 3)
    ]
    claims += [
        make_visit("none", provider, [1, 1, 2, 9, 9, 20, 22, 24][provider % 8])
        for provider in hospitals
    ]
    for n, route in enumerate(
        [(2, 3), (5, 6), (0, 7), (7, 900), (7, 900), (0, 1), (900, 901)]
    ):
        claims += [
            make_visit(f"P{n}", provider, day)
            for day, provider in enumerate(route, start=1)
        ]
    data_dir = write_tables(tmp_path, claims=claims)

    check_hub_scores(spark, data_dir)
    assert_matches_sql(
        run_transfer_networks(spark, data_dir),
        get_reference_sql(run_transfer_networks),
        data_dir,
    )
    edges_df, bundled_dfs = transfers._build_pagerank_edges(
        transfers._filter_transfer_candidates(read_feeds(spark, data_dir).claims)
    )
    assert (
        sum(df.count() for df in (edges_df, *bundled_dfs)) < 3 * len(hospitals) + 8 * 8
    )


def test_frequent_itemsets_match_brute_force(spark):
    rng = random.Random(1)
    baskets = Counter((0, *sorted(rng.sample(range(1, 9), n % 6))) for n in range(300))
    expected = Counter()
    for items, freq in baskets.items():
        expected.update(
            {subset: freq for n in range(6) for subset in combinations(items, n + 1)}
        )
    baskets_df = spark.createDataFrame(
        list(baskets.items()), "items array<int>, freq long"
    )
    actual = {
        tuple(items): freq
        for items, freq in find_frequent_itemsets(baskets_df, 8).collect()
    }
    assert actual == {items: freq for items, freq in expected.items() if freq >= 8}


def test_communities_are_not_merged_by_a_hub(spark):
    cliques = [range(start, start + 6) for start in range(0, 30, 6)]
    edges = [(a, b, 3) for clique in cliques for a, b in combinations(clique, 2)]
    edges += [(99, node, 2) for node in range(30)]
    edges_df = create_local_dataframe(
        spark, edges, columns(a=LONG, b=LONG, weight=LONG)
    )
    community_by_node = dict(detect_communities(edges_df).collect())
    assert [
        len({community_by_node[node] for node in clique}) for clique in cliques
    ] == [1] * 5
    assert len({community_by_node[node] for node in range(30)}) == 5


def test_shared_patient_edges_weight_each_hospital_equally(spark):
    visits = [("P1", provider) for provider in (1, 2, 2, 3, 4, 5)] + [
        ("P2", 1),
        (None, 2),
        (None, 3),
    ]
    visits += [("unknown", provider) for provider in range(10, 60)]
    feeds = make_feeds(
        spark,
        claims=[
            {"patient_id": patient, "provider_id": provider}
            for patient, provider in visits
        ],
        hospitals=[{"provider_id": provider} for provider in range(60)],
    )
    expected = [(f"H{a}", f"H{b}", 1) for a, b in combinations(range(1, 6), 2)]
    expected += [(f"H{provider}", "Punknown", 1) for provider in range(10, 60)]
    assert collect_sorted_rows(
        build_shared_patient_edges(shared_visits(feeds))
    ) == sorted(expected)


def test_patient_seen_at_50k_hospitals_counts_as_shared_at_each(spark):
    base_df = spark.range(50_000).selectExpr("id AS feed_pos", "id AS provider_id")
    feeds = make_feeds(spark).replacing(
        claims=base_df.selectExpr("*", "'unknown' AS patient_id"),
        hospitals=base_df.selectExpr(
            "*", "'Example' AS hospital_name", "'AA' AS state"
        ),
    )
    assert (
        detect_referral_regions(feeds).filter("shared_patients = 1").count() == 50_000
    )


def test_regions_group_hospitals_by_shared_patients(spark, as_if_huge):
    visits = [(f"P{n}", hospital) for n in range(9) for hospital in (1, 2, 3)]
    visits += [(f"Q{n}", hospital) for n in range(9) for hospital in (4, 5)]
    visits += [
        ("R", 3),
        ("R", 4),
        ("R", 99),
        ("S", 6),
        (None, 6),
        (None, 1),
        ("P1", None),
    ]
    feeds = make_feeds(
        spark,
        claims=[
            {"patient_id": patient, "provider_id": provider}
            for patient, provider in visits
        ],
        hospitals=[
            {"provider_id": provider} for provider in (1, 1, 2, 3, 4, 5, 6, 7, None)
        ],
    )
    assert collect_sorted_rows(
        detect_referral_regions(feeds), "provider_id", "region_id", "region_size"
    ) == [
        *((provider, 1, 3) for provider in (1, 2, 3)),
        *((provider, 4, 2) for provider in (4, 5)),
        *((provider, provider, 1) for provider in (6, 7)),
    ]


def test_region_modularity_is_close_to_greedy_baseline(spark, medium_dir):
    hospitals_by_patient = defaultdict(set)
    shared_counts = Counter()
    visits_sql = "SELECT patient_id, provider_id FROM claims SEMI JOIN hospitals USING (provider_id)"
    for patient, hospital in (
        connect_duckdb(medium_dir)
        .sql(f"{visits_sql} WHERE patient_id NOTNULL")
        .fetchall()
    ):
        hospitals_by_patient[patient].add(hospital)
    edges = np.array(
        [
            pair
            for visited in hospitals_by_patient.values()
            for pair in combinations(visited, 2)
        ]
    )
    hospitals, endpoint_indices = np.unique(edges, return_inverse=True)
    adjacency = np.zeros((len(hospitals), len(hospitals)))
    np.add.at(adjacency, tuple(endpoint_indices.T), 1 / len(edges) / 2)
    adjacency = adjacency + adjacency.T
    modularity_matrix = adjacency - np.outer(
        adjacency.sum(axis=0), adjacency.sum(axis=0)
    )

    rows_by_hospital = {
        row.provider_id: row
        for row in run_referral_regions(spark, medium_dir).collect()
    }
    shared_counts.update(
        hospital
        for visited in hospitals_by_patient.values()
        if len(visited) > 1
        for hospital in visited
    )
    assert (
        Counter(
            {
                hospital: row.shared_patients
                for hospital, row in rows_by_hospital.items()
            }
        )
        == shared_counts
    )
    regions = np.array([rows_by_hospital[hospital].region_id for hospital in hospitals])
    modularity = modularity_matrix[regions[:, None] == regions].sum()

    while (gains := np.triu(modularity_matrix, 1)).max() > 0:
        target, source = np.unravel_index(gains.argmax(), gains.shape)
        for view in (modularity_matrix, modularity_matrix.T):
            view[target] += view[source]
            view[source] = 0
    assert modularity >= 0.9 * modularity_matrix.trace()


def check_neighbours(entries, result_rows, k=5):
    """Assert that cosine similarities are correct, ranks are ordered, and recall@k is at least 90%."""
    ids, row_indices = np.unique([entry[0] for entry in entries], return_inverse=True)
    features, col_indices = np.unique(
        [entry[1] for entry in entries], return_inverse=True
    )
    vectors = np.zeros((len(ids), len(features)))
    vectors[row_indices, col_indices] = [entry[2] for entry in entries]
    vectors /= np.linalg.norm(vectors, axis=1, keepdims=True)
    cosines = vectors @ vectors.T
    np.fill_diagonal(cosines, -1)
    k = min(k, len(ids) - 1)

    query_ids, neighbour_ids, rank, similarity = map(
        np.array, zip(*sorted(result_rows, key=lambda r: (r[0], r[2])))
    )
    assert query_ids.tolist() == ids.repeat(k).tolist()
    assert rank.tolist() == list(range(1, k + 1)) * len(ids)
    assert len(set(zip(query_ids, neighbour_ids))) == len(result_rows)
    assert np.allclose(
        similarity,
        cosines[ids.searchsorted(query_ids), ids.searchsorted(neighbour_ids)],
    )
    assert (np.diff(similarity.reshape(-1, k)) <= 0).all()
    assert np.mean(similarity >= np.sort(cosines)[:, -k].repeat(k) - 1e-6) >= 0.9


def test_neighbours_with_duplicate_vectors_and_oversized_cells(spark, monkeypatch):
    monkeypatch.setattr(neighbours, "_BLOCK_CANDIDATES", 16)
    monkeypatch.setattr(neighbours, "_BLOCK_QUERIES", 100)
    rng = random.Random(4)
    entries = [(n, feature, 2) for n in range(200) for feature in (1, 2)]
    for n in range(200, 600):
        features = {
            *rng.sample(range(n % 8 * 6, n % 8 * 6 + 6), 4),
            *rng.sample(range(5000), 4),
        }
        entries += [(n, feature, rng.randint(1, 9)) for feature in features]
    neighbours_df = neighbours.find_nearest_neighbours(
        create_local_dataframe(spark, entries, ENTRIES_SCHEMA), 5, cell_size=30
    )
    check_neighbours(entries, neighbours_df.collect())


def test_neighbours_include_all_other_vectors_when_fewer_than_k(spark):
    entries = [(1, 1, 1), (2, 2, 1), (3, 1, 1), (3, 2, 1)]
    neighbours_df = neighbours.find_nearest_neighbours(
        create_local_dataframe(spark, entries, ENTRIES_SCHEMA), 5
    )
    check_neighbours(entries, neighbours_df.collect())


@pytest.mark.parametrize("data_dir", ["large_dir", "awkward_dir"], indirect=True)
def test_similar_hospitals_job_has_high_recall(spark, data_dir):
    entries = connect_duckdb(data_dir).sql(
        """SELECT provider_id, diagnosis_code, count(*) FROM claims
        WHERE provider_id IS NOT NULL AND diagnosis_code IS NOT NULL
        GROUP BY 1, 2 QUALIFY sum(count(*)) OVER (PARTITION BY provider_id) >= 20"""
    )
    check_neighbours(
        entries.fetchall(), run_similar_hospitals(spark, data_dir).collect()
    )
