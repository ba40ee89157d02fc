"""The task-local part of the metric-space similarity join (based on Jacox and Samet, 2008).

Jaccard distance is a metric. If ``x`` is nearest to pivot ``i``, ``y`` is nearest to pivot ``j``
and they are within ``radius`` of each other, then by the triangle inequality ``x`` is at most
``2 * radius`` further from ``j`` than from ``i``. So it is enough to self-join each Voronoi cell,
and to join the boundary window of cell ``i`` toward ``j`` with that of ``j`` toward ``i``.
"""

from __future__ import annotations

from collections.abc import Sequence
from itertools import combinations_with_replacement, product

import numpy as np

from claimstar.llm import columnar
from claimstar.llm.shingles import Similarity

Sets = Sequence[np.ndarray]

PIVOTS = 8

# Partition by pivots only if at most this fraction of the candidate pairs remains.
MAX_SHARE_LEFT = 0.5

_BRUTE_FORCE_MAX_PAIRS = 64 * 64
_EPSILON = 1e-9
# Shingles shared by more than one in this many pairs are counted by dense matrix multiplication.
_DENSE_THRESHOLD = 200
_DENSE_COLUMNS = 1024


def assign_to_pivots(
    shingles: np.ndarray, pivots: Sets, radius: float
) -> tuple[int, np.ndarray]:
    """Return the nearest pivot's index and a per-pivot mask of the windows containing the set."""
    distances = np.empty(len(pivots))
    for i, pivot in enumerate(pivots):
        overlap = _intersection_size(pivot, shingles)
        distances[i] = 1 - overlap / (len(shingles) + len(pivot) - overlap)
    return int(distances.argmin()), distances - distances.min() <= 2 * radius + _EPSILON


def centre(pivots: Sets) -> np.ndarray:
    """Return the shingles in a majority of the pivots, approximating the source of near-duplicates.

    With an even number of pivots, the last is ignored to avoid ties.
    """
    voting_pivots = pivots if len(pivots) % 2 else pivots[:-1]
    shingles, counts = np.unique(np.concatenate(voting_pivots), return_counts=True)
    return shingles[2 * counts > len(voting_pivots)]


def in_core(shingles: np.ndarray, centroid: np.ndarray, similarity: Similarity) -> bool:
    """Return whether the set is within half the radius of ``centroid``. Any two such sets match."""
    overlap = _intersection_size(shingles, centroid)
    return 200 * overlap >= (100 + similarity.percent) * (
        len(shingles) + len(centroid) - overlap
    )


def _intersection_size(values: np.ndarray, others: np.ndarray) -> int:
    """Count the elements of ``others`` found in ``values``, which must be sorted and non-empty."""
    return int(
        np.count_nonzero(
            values.take(values.searchsorted(others), mode="clip") == others
        )
    )


def link_matrix(
    sets: Sets, left: np.ndarray, right: np.ndarray, similarity: Similarity
) -> np.ndarray:
    """Return the symmetric adjacency matrix of matches between the ``left`` and ``right`` sets.

    Both are arrays of indices into ``sets``, and must be either identical or disjoint.
    """
    adjacency = np.zeros((len(sets), len(sets)), bool)
    sizes = np.array([len(shingles) for shingles in sets])
    stack = [(left, right)]
    while stack:
        left, right = stack.pop()
        subjoins = _split_join(sets, left, right, similarity.radius)
        if subjoins is not None:
            stack += subjoins
            continue
        overlaps = intersections([sets[n] for n in left], [sets[n] for n in right])
        thresholds = similarity.percent * (sizes[left, None] + sizes[right])
        adjacency[np.ix_(left, right)] = (
            100 + similarity.percent
        ) * overlaps >= thresholds
    np.fill_diagonal(adjacency, False)
    return adjacency | adjacency.T


def _split_join(
    sets: Sets, left: np.ndarray, right: np.ndarray, radius: float
) -> list[tuple[np.ndarray, np.ndarray]] | None:
    """Split a join into smaller ones, or return None if it is small or pivots prune too little."""
    if len(left) * len(right) <= _BRUTE_FORCE_MAX_PAIRS:
        return None
    set_ids = np.union1d(left, right)
    self_join = left[0] == right[0]
    pivot_ids = np.random.default_rng(len(set_ids)).choice(
        set_ids, PIVOTS, replace=False
    )
    pivots = [sets[pivot_id] for pivot_id in pivot_ids]
    cell_ids = np.zeros(len(sets), int)
    in_window = np.zeros((len(sets), PIVOTS), bool)
    for set_id in set_ids:
        cell_ids[set_id], in_window[set_id] = assign_to_pivots(
            sets[set_id], pivots, radius
        )

    def get_window(side: np.ndarray, cell: int, other_cell: int) -> np.ndarray:
        return side[(cell_ids[side] == cell) & in_window[side, other_cell]]

    cells = range(PIVOTS)
    cell_pairs = (
        combinations_with_replacement(cells, 2) if self_join else product(cells, cells)
    )
    joins = {
        (i, j): (get_window(left, i, j), get_window(right, j, i)) for i, j in cell_pairs
    }
    cost = sum(
        len(a) * len(b) * (1 + (self_join and i != j))
        for (i, j), (a, b) in joins.items()
    )
    if cost > MAX_SHARE_LEFT * len(left) * len(right):
        return None
    return [(a, b) for a, b in joins.values() if len(a) and len(b)]


def intersections(left: Sets, right: Sets) -> np.ndarray:
    """Return the matrix of intersection sizes between each left set and each right set."""
    l_rows, r_rows = (
        np.repeat(np.arange(len(s)), [len(x) for x in s]) for s in (left, right)
    )
    vocab, term_ids = np.unique(np.concatenate([*left, *right]), return_inverse=True)
    l_terms = term_ids[: len(l_rows)]
    r_terms = term_ids[len(l_rows) :]
    r_counts = np.bincount(r_terms, minlength=len(vocab))
    pair_counts = np.bincount(l_terms, minlength=len(vocab)) * r_counts
    overlaps = np.zeros((len(left), len(right)), np.int64)
    is_dense = pair_counts * _DENSE_THRESHOLD > overlaps.size

    block, column = np.divmod(
        np.where(is_dense, np.cumsum(is_dense) - 1, -1), _DENSE_COLUMNS
    )
    for block_id in range(block.max() + 1):
        matrices = []
        for num_rows, rows, shingles in (len(left), l_rows, l_terms), (
            len(right),
            r_rows,
            r_terms,
        ):
            in_block = np.flatnonzero((block == block_id)[shingles])
            matrices.append(np.zeros((num_rows, _DENSE_COLUMNS), np.float32))
            matrices[-1][rows[in_block], column[shingles[in_block]]] = 1
        overlaps += (matrices[0] @ matrices[1].T).astype(np.int32)

    postings = r_rows[np.argsort(r_terms)]
    r_offsets = columnar.lengths_to_offsets(r_counts)
    sparse_idx = np.flatnonzero((~is_dense & (pair_counts > 0))[l_terms])
    for start, end in columnar.run_boundaries(l_rows[sparse_idx]):
        shingles = l_terms[sparse_idx[start:end]]
        lengths = r_counts[shingles]
        offsets = columnar.lengths_to_offsets(lengths)
        indices = np.arange(offsets[-1]) + np.repeat(
            r_offsets[shingles] - offsets[:-1], lengths
        )
        overlaps[l_rows[sparse_idx[start]]] += np.bincount(
            postings[indices], minlength=len(right)
        )
    return overlaps


def components(adjacency: np.ndarray) -> np.ndarray:
    """Label each node of a symmetric adjacency matrix by its connected component's lowest index."""
    roots = np.arange(len(adjacency))
    unvisited = adjacency.any(axis=1)
    for root in np.flatnonzero(unvisited):
        frontier = [root] if unvisited[root] else []
        while len(frontier):
            roots[frontier], unvisited[frontier] = root, False
            frontier = np.flatnonzero(adjacency[frontier].any(axis=0) & unvisited)
    return roots
