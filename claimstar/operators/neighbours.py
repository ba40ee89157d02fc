"""Approximate cosine nearest neighbours, using a multi-level inverted file (IVF) index.

Vectors are clustered into cells, and each query probes only its nearest cells. The centroids are
indexed recursively until they fit in a single cell. This keeps cells small regardless of the number
of vectors, and every level is a DataFrame.

Search parameters are calibrated against an exact search on a sample: the search is widened just
enough to reach the target recall on that sample. Reported similarities are exact.
"""

from __future__ import annotations

import math
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, desc, expr, lit, pmod, row_number, xxhash64

from claimstar.operators import cosine_blocks
from claimstar.operators.joins import skew_safe_join
from claimstar.operators.latest import earliest
from claimstar.operators.ranking import top_n_per_group
from claimstar.runtime.scratch import materialize, materialize_with_metric

# Pickle by value so that executors need NumPy and Arrow, but not this package.
cloudpickle.register_pickle_by_value(cosine_blocks)

_MATCH_SCHEMA = "id long, peer long, similarity double"

_CALIBRATION_QUERIES = 500
_KMEANS_ITERATIONS = 3
# Cells probed per upper level while building the index and at the start of calibration.
_INITIAL_BEAM_WIDTH = 16

# Memory bounds per comparison. Cells with more candidates or queries are split to these sizes.
_BLOCK_CANDIDATES = 4096
_BLOCK_QUERIES = 16_384


class _IvfIndex(NamedTuple):
    """Vectors with their assigned ``cell``, and the centroid index (None for a single cell)."""

    housed: DataFrame
    centres: _IvfIndex | None = None


def find_nearest_neighbours(
    entries: DataFrame,
    count: int,
    min_weight: float = 0,
    recall: float = 0.96,
    cell_size: int = 256,
) -> DataFrame:
    """Return ``id, peer, rank, similarity`` for each vector's ``count`` nearest other vectors.

    ``entries`` has one ``id, feature, weight`` row per non-zero vector entry. Vectors whose weights
    sum to less than ``min_weight`` are excluded.
    """
    hashed = entries.withColumn("feature", xxhash64("feature"))
    vectors = materialize(_build_unit_vectors(hashed, min_weight), "vectors")
    # Duplicate vectors are interchangeable as neighbours, so count + 1 copies suffice for any query.
    fingerprinted = vectors.withColumn("shape", xxhash64("features", "weights"))
    candidates, num_candidates = materialize_with_metric(
        top_n_per_group(
            fingerprinted, ["shape"], ["id"], count + 1, "copy", "id"
        ).select(*vectors.columns),
        F.count("*"),
        "candidates",
    )
    index = _build_index(candidates, num_candidates, cell_size)
    num_probes, width = _calibrate_search(index, vectors, count, recall)
    # No cell is empty, so probing count + 1 cells always yields enough neighbours.
    return _search_index(
        index, vectors, count, max(num_probes, count + 1), width, others=True
    )


def _build_unit_vectors(entries: DataFrame, min_weight: float) -> DataFrame:
    sorted_entries = "sort_array(collect_list(struct(feature, weight))) AS entries"
    return (
        entries.groupBy("id")
        .agg(
            expr(sorted_entries),
            expr("sqrt(sum(DOUBLE(weight) * weight)) AS norm"),
            F.sum("weight").alias("total_weight"),
        )
        .filter(col("total_weight") >= min_weight)
        .selectExpr(
            "id",
            "entries.feature AS features",
            "transform(entries, entry -> entry.weight / norm) AS weights",
        )
    )


def _assign_single_cell(vectors: DataFrame) -> DataFrame:
    return vectors.withColumn("cell", lit(0).cast("long"))


def _build_index(vectors: DataFrame, num_vectors: int, cell_size: int) -> _IvfIndex:
    """Build the index with spherical k-means, sampling the initial centroids by hash."""
    if num_vectors <= cell_size:
        return _IvfIndex(_assign_single_cell(vectors))

    def index_centroids(centroids: DataFrame) -> _IvfIndex:
        return _build_index(
            *materialize_with_metric(centroids, F.count("*"), "centres"), cell_size
        )

    id_hash = xxhash64("id")
    bucketed = vectors.withColumns(
        {"lot": id_hash, "id": pmod(id_hash, math.ceil(num_vectors / cell_size))}
    )
    centroid_index = index_centroids(
        earliest(bucketed, ["id"], ["lot"], ["features", "weights"])
    )
    entries = "inline(arrays_zip(features, weights)) AS (feature, weight)"
    for _ in range(_KMEANS_ITERATIONS):
        assignments = materialize(
            _assign_probe_cells(centroid_index, vectors, 1, _INITIAL_BEAM_WIDTH),
            "cells",
        )
        grouped = assignments.selectExpr("cell AS id", entries).groupBy("id", "feature")
        centroid_index = index_centroids(
            _build_unit_vectors(grouped.agg(F.sum("weight").alias("weight")), -math.inf)
        )
    return _IvfIndex(assignments, centroid_index)


def _assign_probe_cells(
    centroid_index: _IvfIndex | None, queries: DataFrame, num_probes: int, width: int
) -> DataFrame:
    """Repeat each query for its ``num_probes`` nearest cells, adding a ``cell`` column."""
    if centroid_index is None:
        return _assign_single_cell(queries)
    nearest_cells = _search_index(
        centroid_index, queries, num_probes, width, width
    ).selectExpr("id", "peer AS cell")
    return queries.join(nearest_cells, "id")


def _search_index(
    index: _IvfIndex,
    queries: DataFrame,
    count: int,
    num_probes: int,
    width: int,
    others: bool = False,
) -> DataFrame:
    """Return each query's top ``count`` matches from its ``num_probes`` nearest cells.

    ``width`` is the beam width at each upper level. Similarities are computed per tile, which pairs
    a chunk of a cell's candidates (``block``) with a chunk of its queries (``lane``).
    """
    probes = _assign_probe_cells(index.centres, queries, num_probes, width)
    if index.centres is not None:
        probes = materialize(probes, "visits")
    tile_grid = materialize(
        index.housed.selectExpr("cell", "true AS resides")
        .union(probes.selectExpr("cell", "false"))
        .groupBy("cell")
        .agg(
            expr(f"ceil(count_if(resides) / {_BLOCK_CANDIDATES}) AS blocks"),
            expr(f"ceil(count_if(NOT resides) / {_BLOCK_QUERIES}) AS lanes"),
        )
        .filter("blocks > 0 AND lanes > 0"),
        "tiles",
    )

    def assign_tiles(rows: DataFrame, hash_axis: str, replicate_axis: str) -> DataFrame:
        return skew_safe_join(rows, tile_grid, ["cell"], "inner", "id").selectExpr(
            *rows.columns,
            f"pmod(xxhash64(id, cell), {hash_axis}s) AS {hash_axis}",
            f"explode(sequence(0, {replicate_axis}s - 1)) AS {replicate_axis}",
        )

    def search_tile(tile_queries: pa.Table, tile_candidates: pa.Table) -> pa.Table:
        return cosine_blocks.find_top_k_matches(
            tile_queries, tile_candidates, count, others
        )

    tile_key = ["cell", "block", "lane"]
    query_tiles = assign_tiles(probes, "lane", "block")
    index_tiles = assign_tiles(index.housed, "block", "lane")
    matches = (
        query_tiles.groupBy(*tile_key)
        .cogroup(index_tiles.groupBy(*tile_key))
        .applyInArrow(search_tile, _MATCH_SCHEMA)
    )
    return _select_top_k(matches, count)


def _calibrate_search(
    index: _IvfIndex, vectors: DataFrame, count: int, recall: float
) -> tuple[int, int]:
    """Return the number of cells to probe and the beam width that reach ``recall`` on a sample."""
    width = max(_INITIAL_BEAM_WIDTH, count + 1)
    if index.centres is None:
        return 1, width
    sample = materialize(
        vectors.orderBy(xxhash64("id")).limit(_CALIBRATION_QUERIES), "sample"
    )
    ground_truth = _search_index(
        _IvfIndex(_assign_single_cell(index.housed)),
        sample,
        count,
        1,
        width,
        others=True,
    )
    peer_cells = index.housed.selectExpr("id AS peer", "cell")
    true_cells = materialize(
        ground_truth.join(peer_cells, "peer").selectExpr("id", "cell AS peer"),
        "true-cells",
    )
    while True:
        nearest_cells = _search_index(index.centres, sample, width, width, width)
        ranked_cells = true_cells.join(nearest_cells, ["id", "peer"], "left")
        ranks = [rank or width + 1 for (rank,) in ranked_cells.select("rank").collect()]
        if (num_probes := int(np.quantile(ranks, recall, method="higher"))) <= width:
            return num_probes, width
        width *= 2


def _select_top_k(matches: DataFrame, count: int) -> DataFrame:
    similarity_window = Window.partitionBy("id").orderBy(desc("similarity"), "peer")
    ranked = matches.withColumn("rank", row_number().over(similarity_window))
    return ranked.filter(col("rank") <= count).selectExpr(
        "id", "peer", "BIGINT(rank) AS rank", "least(similarity, 1D) AS similarity"
    )
