"""Approximate maximum inner product search using shifted space-filling curves.

Vectors are projected onto a few random axes and sorted along a Hilbert curve. This is repeated with
different axes and grid shifts (Liao, Lopez and Leutenegger, 2001). Each query is scored against the
rows in a window around its position on each curve, and the top results of all windows are merged.

The required window size depends on the data, so it is calibrated: exact neighbours are computed by
brute force for a bounded sample of queries, and the smallest window that meets the target recall is
used. More curves allow a smaller window, but each shuffles the vectors once, so the number of
curves is chosen to minimize the estimated total cost.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    desc,
    explode,
    expr,
    lit,
    monotonically_increasing_id,
    posexplode,
    row_number,
    size,
    struct,
    when,
)

from claimstar.llm import columnar
from claimstar.llm.frames import (
    bounded_sample,
    materialize_and_clean_up,
    running_total,
    sliced_udf,
)
from claimstar.llm.hilbert import Curves
from claimstar.runtime.scratch import materialize, materialize_with_metric

# A task holds one block of a curve's rows in memory and scores queries against it in batches.
_BLOCK_ROWS = (128, 8192)
_QUERY_BATCH_SIZE = 256
# Cost model: shuffling a vector costs as much as scoring it against this many queries.
_SCORES_PER_COPY = 250
_SCORE_SCHEMA = "query_id long, vec_id long, score double"


@dataclass(frozen=True)
class SearchConfig:
    """Curve settings and the target recall, measured on ``calibration_queries`` sampled queries.

    ``curves_per_pass`` limits how many copies of the vectors are shuffled at once. At least one
    pass runs, and the target recall is independent of the number of passes.
    """

    curves: int = 32
    axes: int = 12
    curves_per_pass: int = 8
    recall: float = 0.95
    calibration_queries: int = 200
    min_window: int = 32
    seed: int = 0


def nearest_neighbours(
    rows: DataFrame,
    queries: DataFrame,
    k: int,
    config: SearchConfig = SearchConfig(),
    key: str = "vec_id",
    vector_col: str = "embedding",
) -> DataFrame:
    """Return each query's approximate top ``k`` rows by inner product, excluding its own id.

    Both inputs need an integer ``key`` and a ``vector_col``; other columns are ignored. The result
    has ``query_id``, a 1-based ``rank``, ``vec_id`` and ``score``, the double-precision inner
    product of the original vectors. Ties are broken by the smaller id. If there are ``k`` rows or
    fewer, all are returned.

    Rows are dropped if the id is null, or if the vector is null, empty, zero or has a null or
    non-finite component. Shorter vectors are zero-padded. A duplicate id is returned once, with its
    best score. If either input is empty, so is the result.
    """
    valid_dfs = _prepare_vectors(rows, key, vector_col), _prepare_vectors(
        queries, key, vector_col
    )
    return materialize_and_clean_up(
        rows.sparkSession, lambda: _search_neighbours(*valid_dfs, k, config)
    )


def _search_neighbours(
    rows: DataFrame, queries: DataFrame, k: int, config: SearchConfig
) -> DataFrame:
    # Among identical vectors, only the k + 1 with the smallest ids can appear in any result.
    duplicate_rank = row_number().over(Window.partitionBy("vector").orderBy("id"))
    items_df = rows.withColumn("copy", duplicate_rank).filter(f"copy <= {k + 1}")
    points_df, (dimensions, max_norm, n_items, n_points) = materialize_with_metric(
        items_df.selectExpr("id", "vector", "norm", "true AS is_item")
        .unionByName(queries.withColumn("is_item", lit(False)))
        .withColumn("point", monotonically_increasing_id()),
        expr(
            "struct(max(size(vector)), max(if(is_item, norm, 0)), count_if(is_item), count(1))"
        ),
        "vectors",
    )
    neighbours_df = points_df.selectExpr(
        "id AS query_id", "id AS vec_id", "norm AS score"
    ).limit(0)
    if 0 < n_items < n_points:
        index = materialize_and_clean_up(
            rows.sparkSession,
            lambda: _with_curve_positions(points_df, dimensions, max_norm, config),
        )
        gaps = _true_neighbour_gaps(index, dimensions, k, config)
        n_curves, window_radius = _tune_search_params(
            gaps, n_points / n_items - 1, k, config
        )
        for first_curve in range(0, n_curves, config.curves_per_pass):
            pass_df = index.withColumn(
                "places", F.slice("places", first_curve + 1, config.curves_per_pass)
            )
            candidates_df = neighbours_df.unionByName(
                _search_windows(pass_df, dimensions, window_radius, k)
            )
            neighbours_df = materialize(
                _rank_top_k(candidates_df, k).drop("rank"), "neighbours"
            )
    return _rank_top_k(neighbours_df, k).select("query_id", "rank", "vec_id", "score")


def _prepare_vectors(rows: DataFrame, key: str, vector_col: str) -> DataFrame:
    """Return distinct ``id, vector, norm`` rows with a non-null id and a positive, finite norm."""
    return (
        rows.select(col(key).cast("long").alias("id"), col(vector_col).alias("vector"))
        .withColumn("norm", expr("aggregate(vector, 0D, (norm, x) -> hypot(norm, x))"))
        .filter("id IS NOT NULL AND norm > 0 AND norm < double('inf')")
        .distinct()
    )


def _rank_top_k(scored: DataFrame, k: int) -> DataFrame:
    rank_window = Window.partitionBy("query_id").orderBy(desc("score"), "vec_id")
    return (
        scored.repartition("query_id")
        .groupBy("query_id", "vec_id")
        .agg(F.max("score").alias("score"))
        .withColumn("rank", row_number().over(rank_window))
        .filter(col("rank") <= k)
    )


def _to_padded_matrix(vectors: pa.Array, width: int) -> np.ndarray:
    """Convert an array of numeric lists to a zero-padded matrix of doubles."""
    matrix = np.zeros((len(vectors), width))
    lengths = np.diff(columnar.list_offsets(vectors))
    matrix[np.arange(width) < lengths[:, None]] = vectors.flatten().to_numpy()
    return matrix


def _with_curve_positions(
    points_df: DataFrame, dimensions: int, max_norm: float, config: SearchConfig
) -> DataFrame:
    """Add ``places``: the number of items that precede each point on each curve."""
    curves = Curves.random(dimensions + 1, config.curves, config.axes, config.seed)

    def compute_curve_keys(batch: pa.Array) -> pa.Array:
        # An extra coordinate maps all items onto a sphere, where maximizing the inner product with
        # a query is equivalent to minimizing the distance to it (Neyshabur and Srebro, 2015).
        scaled = (
            _to_padded_matrix(batch.field("vector"), dimensions)
            / batch.field("scale").to_numpy()[:, None]
        )
        extra_coordinate = np.sqrt(np.maximum(1 - (scaled**2).sum(axis=1), 0))
        curve_keys = curves.keys(np.column_stack((scaled, extra_coordinate)))
        return columnar.list_array(
            curve_keys.ravel(), np.arange(len(batch) + 1) * config.curves
        )

    def estimate_sizes(batch: pa.Array) -> pa.Array:
        return pa.repeat(dimensions + config.curves * config.axes, len(batch))

    scale = when(col("is_item"), max_norm).otherwise(col("norm")).alias("scale")
    keys_expr = sliced_udf(compute_curve_keys, "array<long>", estimate_sizes)(
        struct("vector", scale)
    ).alias("keys")
    tiebreakers = ["is_item", "id", "point"]
    keys_df = materialize(points_df.select(*tiebreakers, keys_expr), "curve-keys")
    exploded_df = keys_df.select(*tiebreakers, posexplode("keys").alias("curve", "key"))
    positions_df = (
        running_total(
            exploded_df, col("curve"), ["key", *tiebreakers], col("is_item"), "place"
        )
        .groupBy("point")
        .agg(expr("array_sort(collect_list(struct(curve, place))).place AS places"))
    )
    return points_df.join(positions_df, "point").drop("point", "norm")


def _find_top_k(
    query_ids: np.ndarray,
    queries: np.ndarray,
    ids: np.ndarray,
    items: np.ndarray,
    mask: np.ndarray | bool,
    k: int,
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return query indices, item indices and scores for each query's top ``k`` within ``mask``.

    A matrix product selects the candidates. They are rescored by summing products in a fixed order,
    so identical vectors get identical scores regardless of which task scores them.
    """
    mask = mask & (query_ids[:, None] != ids)
    approx_scores = np.where(mask, queries @ items.T, -np.inf)
    n_candidates = min(k + len(ids) - len(np.unique(ids)), len(ids))
    tolerance = 1e-12 * np.abs(queries).sum(axis=1) * np.abs(items).max()
    threshold = (
        np.partition(approx_scores, -n_candidates, axis=1)[:, -n_candidates] - tolerance
    )
    query_idx, item_idx = np.nonzero(mask & (approx_scores >= threshold[:, None]))
    scores = np.zeros(len(query_idx))
    for query_coords, item_coords in zip(queries.T, items.T):
        scores += query_coords[query_idx] * item_coords[item_idx]
    order = np.lexsort((ids[item_idx], -scores, query_idx))
    top_idx = order[
        np.arange(len(order)) - np.searchsorted(query_idx, query_idx[order])
        < n_candidates
    ]
    return query_idx[top_idx], item_idx[top_idx], scores[top_idx]


def _unpack_points(
    points: pa.RecordBatch, dimensions: int
) -> tuple[np.ndarray, np.ndarray]:
    return points["id"].to_numpy(), _to_padded_matrix(points["vector"], dimensions)


def _true_neighbour_gaps(
    index: DataFrame, dimensions: int, k: int, config: SearchConfig
) -> np.ndarray:
    """Return the gap between each exact neighbour (rows) and its sampled query per curve (columns)."""
    sample_df = bounded_sample(
        index.filter("NOT is_item"), "id", config.calibration_queries
    )
    (query_batch,) = sample_df.toArrow().combine_chunks().to_batches()

    def search_brute_force(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        query_ids, queries = _unpack_points(query_batch, dimensions)
        for batch in filter(len, batches):
            ids, items = _unpack_points(batch, dimensions)
            query_idx, item_idx, scores = _find_top_k(
                query_ids, queries, ids, items, True, k
            )
            query_positions = _to_padded_matrix(
                query_batch["places"].take(query_idx), config.curves
            )
            item_positions = _to_padded_matrix(
                batch["places"].take(item_idx), config.curves
            )
            offsets = np.arange(len(query_idx) + 1) * config.curves
            gaps = columnar.list_array(
                np.abs(query_positions - item_positions).astype(np.int64).ravel(),
                offsets,
            )
            names = ["query_id", "vec_id", "score", "gaps"]
            yield pa.record_batch(
                [query_ids[query_idx], ids[item_idx], scores, gaps], names
            )

    rank_window = Window.partitionBy("query_id").orderBy(
        desc("score"), "vec_id", "gaps"
    )
    ground_truth_df = (
        index.filter("is_item")
        .mapInArrow(search_brute_force, f"{_SCORE_SCHEMA}, gaps array<long>")
        .withColumn("rank", row_number().over(rank_window))
        .filter(col("rank") <= k)
    )
    return np.array(
        [row.gaps for row in ground_truth_df.select("gaps").collect()] or [[0]]
    )


def _tune_search_params(
    gaps: np.ndarray, queries_per_item: float, k: int, config: SearchConfig
) -> tuple[int, int]:
    """Return the lowest-cost curve count and window radius that reach ``config.recall``."""
    candidates = []
    for first_curve in range(0, config.curves, config.curves_per_pass):
        n_curves = min(first_curve + config.curves_per_pass, config.curves)
        required_radius = np.quantile(
            gaps[:, :n_curves].min(axis=1), config.recall, method="higher"
        )
        window_radius = max(int(required_radius), config.min_window, k + 1)
        cost_per_item = n_curves * (
            _SCORES_PER_COPY + 2 * window_radius * queries_per_item
        )
        candidates.append((cost_per_item, n_curves, window_radius))
    return min(candidates)[1:]


def _search_windows(
    index: DataFrame, dimensions: int, window_radius: int, k: int
) -> DataFrame:
    """Return each query's top items within ``window_radius`` positions, per curve and block.

    Each curve is split into blocks with equal item counts to avoid skew. An item belongs to one
    block, while a query is replicated to every block its window overlaps. A block's items are
    buffered and its queries are streamed against them.
    """
    block_size = int(np.clip(window_radius, *_BLOCK_ROWS))
    radius_sql = f"if(is_item, 0, {window_radius})"
    blocks_sql = f"sequence(greatest(place - {radius_sql}, 0) div {block_size}, (place + {radius_sql}) div {block_size})"
    partitioned_df = (
        index.select(
            "*", size("places").alias("n"), posexplode("places").alias("curve", "place")
        )
        .withColumn("block", explode(expr(blocks_sql)))
        .selectExpr("block * n + curve AS block", "is_item", "id", "vector", "place")
        .repartition("block")
        .sortWithinPartitions("block", desc("is_item"))
    )

    def score_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block, query_batch in _queries_by_block(batches):
            (ids, items), (query_ids, queries) = (
                _unpack_points(b, dimensions) for b in (block, query_batch)
            )
            in_window = (
                np.abs(
                    query_batch["place"].to_numpy()[:, None] - block["place"].to_numpy()
                )
                <= window_radius
            )
            query_idx, item_idx, scores = _find_top_k(
                query_ids, queries, ids, items, in_window, k
            )
            yield pa.record_batch(
                {
                    "query_id": query_ids[query_idx],
                    "vec_id": ids[item_idx],
                    "score": scores,
                }
            )

    return partitioned_df.mapInArrow(score_partition, _SCORE_SCHEMA)


def _queries_by_block(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[tuple[pa.RecordBatch, pa.RecordBatch]]:
    """Yield (block items, query batch) pairs. Input must be sorted by block, with items first."""
    buffered_items, current_block = [], None
    for batch in batches:
        blocks = batch["block"].to_numpy()
        is_item = columnar.flags(batch["is_item"])
        for start, end in columnar.run_boundaries(2 * blocks + is_item):
            if blocks[start] != current_block:
                buffered_items, current_block = [], blocks[start]
            if is_item[start]:
                buffered_items = [
                    pa.concat_batches([*buffered_items, batch[start:end]])
                ]
            elif buffered_items:
                for offset in range(start, end, _QUERY_BATCH_SIZE):
                    yield buffered_items[0], batch[
                        offset : min(offset + _QUERY_BATCH_SIZE, end)
                    ]
