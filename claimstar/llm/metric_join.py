"""Exact Jaccard similarity self-join of shingle sets using recursive Voronoi partitioning.

A region that is too large for one task is partitioned around pivots (see
:mod:`claimstar.llm.voronoi`), and its subregions are split recursively, first by Spark and then
within each task. Every candidate pair lands in exactly one final region, so links (pairs that meet
the similarity threshold) can be counted without materializing them.

Pivots cannot separate sets that all lie within one window width of each other, such as a large
cluster of near-duplicates. However, the sets within half the radius of the cluster centre (its
core) all link to each other by the triangle inequality. Their links are counted without pairwise
comparison, and only pairs with a set outside the core need further processing. A region without a
significant core is hash-partitioned with every set in every window, which is still exact and
produces evenly sized tiles.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from itertools import islice

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    col,
    count,
    explode,
    expr,
    greatest,
    least,
    lit,
    min_by,
    pmod,
    sequence,
    size,
    struct,
    when,
    xxhash64,
)

from claimstar.llm import columnar, voronoi
from claimstar.llm.frames import sliced_udf, with_struct_fields
from claimstar.llm.shingles import Similarity, to_numpy_arrays, to_list_array
from claimstar.operators.frames import union_all
from claimstar.operators.joins import skew_safe_join
from claimstar.runtime.scratch import materialize, materialize_with_metric

# A region is either a self-join or a join between its left and right sides.
_BOTH, _LEFT, _RIGHT = 0, -1, 1
_PAIR_COUNT_SQL = (
    f"pow(count_if(side = {_BOTH}), 2) / 2"
    f" + double(count_if(side = {_LEFT})) * count_if(side = {_RIGHT})"
)
_MEMBER_COLUMNS = ("region", "side", "node", "copies", "size", "shingles")
_REGIONS_PER_BATCH = 256
# A core justifies another pass only if it resolves at least this fraction of a region's pairs.
_MIN_CORE_SHARE = 0.1


@dataclass(frozen=True)
class RegionSize:
    """Approximate per-task limits on sets and total shingles. They do not affect the result."""

    sets: int = 1500
    shingles: int = 800_000


def join_regions(
    sets: DataFrame, similarity: Similarity, fits: RegionSize
) -> DataFrame:
    """Find all links among the sets of each ``region``.

    ``sets`` has one row per distinct set, with its ``node`` id, its number of ``copies`` and its
    sorted ``shingles``. In the result, each ``node`` is connected to its ``root``, and its
    ``links`` sum to the total copies of the other sets it links to. Sets without links are omitted.
    """
    members = sets.withColumns({"side": lit(_BOTH), "size": size("shingles")})
    final_regions, core_links = [], []
    while True:
        members = materialize(members.select(*_MEMBER_COLUMNS), "regions")
        large, large_count = materialize_with_metric(
            _find_oversized_regions(members, fits), count("*"), "large"
        )
        if not large_count:
            final_regions.append(members)
            break
        final_regions.append(
            skew_safe_join(members, large, ["region"], "left_anti", "node")
        )
        to_split = skew_safe_join(
            members, large.filter("pairs > 0"), ["region"], "left_semi", "node"
        )
        assigned = materialize(_located(to_split, similarity), "cells")
        strategies, pending_count = materialize_with_metric(
            _choose_split_strategies(assigned, large),
            expr("count_if(way != 'tiles' AND unsettled)"),
            "splits",
        )
        with_strategy = skew_safe_join(
            assigned, strategies, ["region"], "inner", "node"
        )
        by_pivots, by_core, by_tiles = (
            with_strategy.filter(col("way") == name)
            for name in ("pivots", "core", "tiles")
        )
        core_links.append(_core_links(by_core))
        final_regions.append(
            _replicate_to_subregions(_partition_by_hash(by_tiles)).select(
                *_MEMBER_COLUMNS
            )
        )
        if not pending_count:
            break
        members = _replicate_to_subregions(
            by_pivots.unionByName(_partition_by_core(by_core.filter("unsettled")))
        )
    return union_all(
        [_join_in_tasks(union_all(final_regions), similarity), *core_links]
    )


def _find_oversized_regions(members: DataFrame, fits: RegionSize) -> DataFrame:
    """Return regions too large for one task, with their pair count and per-side load in tasks."""

    def estimate_load(predicate: str) -> Column:
        n_sets = expr(f"count_if({predicate})")
        n_shingles = expr(f"sum(if({predicate}, size, 0))")
        return least(greatest(n_sets / fits.sets, n_shingles / fits.shingles), n_sets)

    return (
        members.groupBy("region")
        .agg(
            estimate_load("true").alias("load"),
            estimate_load(f"side != {_RIGHT}").alias("left_load"),
            estimate_load(f"side != {_LEFT}").alias("right_load"),
            expr(_PAIR_COUNT_SQL).alias("pairs"),
        )
        .filter("load > 1")
    )


def _located(members: DataFrame, similarity: Similarity) -> DataFrame:
    """Sample each region's pivots by hash; add each set's ``home``, ``windows`` and ``in_core``."""

    def find_centres(batch: pa.Array) -> pa.Array:
        return to_list_array(
            [voronoi.centre(to_numpy_arrays(row.values)) for row in batch]
        )

    node_hash = xxhash64("region", "node")
    pivots = materialize(
        members.groupBy("region", pmod(node_hash, voronoi.PIVOTS).alias("slot"))
        .agg(min_by("shingles", node_hash).alias("pivot"))
        .groupBy("region")
        .agg(expr("array_sort(collect_list(struct(slot, pivot))).pivot AS pivots"))
        .withColumn(
            "centre",
            sliced_udf(find_centres, "array<long>", pc.list_value_length)("pivots"),
        ),
        "pivots",
    )

    def assign_cells(batch: pa.Array) -> pa.Array:
        sets = to_numpy_arrays(batch.field("shingles"))
        assignments = [
            voronoi.assign_to_pivots(
                shingles, to_numpy_arrays(row_pivots.values), similarity.radius
            )
            for shingles, row_pivots in zip(sets, batch.field("pivots"))
        ]
        return columnar.to_struct_array(
            home=[home for home, _ in assignments],
            windows=to_list_array(
                [np.flatnonzero(in_window) for _, in_window in assignments]
            ),
            in_core=[
                voronoi.in_core(shingles, centre, similarity)
                for shingles, centre in zip(
                    sets, to_numpy_arrays(batch.field("centre"))
                )
            ],
        )

    schema = "home int, windows array<int>, in_core boolean"
    cell_udf = sliced_udf(assign_cells, schema, lambda batch: batch.field("size"))
    joined = skew_safe_join(members, pivots, ["region"], "inner", "node")
    assigned = with_struct_fields(
        joined, cell_udf(struct("size", "shingles", "pivots", "centre"))
    )
    return assigned.drop("pivots", "centre")


def _choose_split_strategies(assigned: DataFrame, large: DataFrame) -> DataFrame:
    """Return each oversized region's strategy (``way``), core statistics and ``unsettled`` flag."""
    core_stats = (
        assigned.filter("in_core")
        .groupBy("region")
        .agg(
            expr(_PAIR_COUNT_SQL).alias("core_pairs"),
            F.min("node").alias("root"),
            expr(f"sum(if(side != {_RIGHT}, copies, 0)) AS left_copies"),
            expr(f"sum(if(side != {_LEFT}, copies, 0)) AS right_copies"),
        )
    )
    strategy = (
        when(col("left") <= voronoi.MAX_SHARE_LEFT * col("pairs"), "pivots")
        .when(col("core_pairs") >= _MIN_CORE_SHARE * col("pairs"), "core")
        .otherwise("tiles")
    )
    return (
        _replicate_to_subregions(assigned)
        .groupBy("parent", "region")
        .agg(
            expr(_PAIR_COUNT_SQL).alias("left"),
            bool_or(~col("in_core")).alias("unsettled"),
        )
        .groupBy(col("parent").alias("region"))
        .agg(F.sum("left").alias("left"), bool_or("unsettled").alias("unsettled"))
        .join(large, "region")
        .join(core_stats, "region", "left")
        .withColumn("way", strategy)
    )


def _core_links(members: DataFrame) -> DataFrame:
    """Count links within each core, where a set links to all others or to the opposite side."""
    links_sql = (
        f"CASE side WHEN {_LEFT} THEN right_copies WHEN {_RIGHT} THEN left_copies"
        " ELSE left_copies - copies END AS links"
    )
    return (
        members.filter("in_core")
        .selectExpr("node", "root", links_sql)
        .filter("links > 0")
    )


def _partition_by_core(members: DataFrame) -> DataFrame:
    """Assign core sets to cell 1 and the rest to cell 0, skipping only the core's self-join."""
    windows = expr("if(in_core, array(0), array(0, 1))")
    return members.withColumns({"home": col("in_core").cast("int"), "windows": windows})


def _partition_by_hash(members: DataFrame) -> DataFrame:
    """Hash sets into cells, sized per side so an unbalanced join replicates the small side."""

    def cell_count(use_right: str) -> Column:
        return expr(f"int(ceil(2 * if({use_right}, right_load, left_load)))")

    home = pmod(xxhash64("node", "region"), cell_count(f"side = {_RIGHT}")).cast("int")
    windows = sequence(lit(0), cell_count(f"side != {_RIGHT}") - 1)
    return members.withColumns({"home": home, "windows": windows})


def _replicate_to_subregions(assigned: DataFrame) -> DataFrame:
    """Replicate each set to the subregions of its home cell and of every window containing it."""
    side = f"if(side = {_BOTH}, int(sign(home - toward)), side)"
    cell_pair = f"if({side} = {_RIGHT}, array(toward, home), array(home, toward))"
    return assigned.withColumn("toward", explode("windows")).withColumns(
        {
            "parent": col("region"),
            "region": expr(f"xxhash64(region, {cell_pair})"),
            "side": expr(side),
        }
    )


def _join_in_tasks(members: DataFrame, similarity: Similarity) -> DataFrame:
    def join_region(region: pa.RecordBatch) -> np.ndarray:
        sides, nodes, copies = (
            region[name].to_numpy() for name in ("side", "node", "copies")
        )
        left = np.flatnonzero(sides != _RIGHT)
        right = np.flatnonzero(sides != _LEFT)
        if len(nodes) < 2 or not (len(left) and len(right)):
            return np.empty((3, 0), np.int64)
        adjacency = voronoi.link_matrix(
            to_numpy_arrays(region["shingles"]), left, right, similarity
        )
        links = np.array([copies[row].sum() for row in adjacency])
        return np.array([nodes, nodes[voronoi.components(adjacency)], links])[
            :, links > 0
        ]

    def join_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        joined = map(join_region, columnar.iter_sorted_groups(batches, "region"))
        while chunk := list(islice(joined, _REGIONS_PER_BATCH)):
            yield pa.record_batch(
                list(np.concatenate(chunk, axis=1)), ["node", "root", "links"]
            )

    ordered = (
        members.drop("size")
        .repartition("region")
        .sortWithinPartitions("region", "node")
    )
    return ordered.mapInArrow(join_partition, "node long, root long, links long")
