"""NumPy kernels for nearest-neighbour search. Each runs inside a task on one bounded-size block.

A block is an Arrow table of sparse unit vectors: ``id`` and the lists ``features`` and ``weights``.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

_CHUNK_SIZE = 1024


def _to_coo_arrays(block: pa.Table) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the row index, feature and weight of every non-zero entry."""
    rows = np.repeat(
        np.arange(len(block)), pc.list_value_length(block["features"]).to_numpy()
    )
    features = pc.list_flatten(block["features"]).to_numpy()
    weights = pc.list_flatten(block["weights"]).to_numpy()
    return rows, features, weights


def _to_dense_matrix(block: pa.Table, vocabulary: np.ndarray) -> np.ndarray:
    rows, features, weights = _to_coo_arrays(block)
    cols = np.searchsorted(vocabulary, features).clip(max=len(vocabulary) - 1)
    in_vocabulary = vocabulary[cols] == features
    matrix = np.zeros((len(block), len(vocabulary)))
    matrix[rows[in_vocabulary], cols[in_vocabulary]] = weights[in_vocabulary]
    return matrix


def find_top_k_matches(
    queries: pa.Table, candidates: pa.Table, count: int, others: bool
) -> pa.Table:
    """Return ``id, peer, similarity`` for each query's exact top ``count`` cosine matches.

    If ``others`` is true, self-matches (candidates with the query's id) are excluded.
    """
    results = [
        pa.schema(
            {"id": "int64", "peer": "int64", "similarity": "float64"}
        ).empty_table()
    ]
    peers = candidates["id"].to_numpy()
    count = min(count, len(peers))
    vocabulary = np.unique(_to_coo_arrays(candidates)[1])
    for start in range(0, len(queries) if count else 0, _CHUNK_SIZE):
        chunk = queries.slice(start, _CHUNK_SIZE)
        vocab_chunks = (
            vocabulary[i : i + _CHUNK_SIZE]
            for i in range(0, len(vocabulary), _CHUNK_SIZE)
        )
        cosines = sum(
            _to_dense_matrix(chunk, vocab) @ _to_dense_matrix(candidates, vocab).T
            for vocab in vocab_chunks
        )
        ids = chunk["id"].to_numpy()
        cosines[others & (ids[:, None] == peers)] = -np.inf
        top_k = np.argpartition(cosines, -count, axis=1)[:, -count:]
        similarity = np.take_along_axis(cosines, top_k, axis=1).ravel()
        matches = {
            "id": ids.repeat(count),
            "peer": peers[top_k].ravel(),
            "similarity": similarity,
        }
        results.append(pa.table(matches).filter(np.isfinite(similarity)))
    return pa.concat_tables(results)
