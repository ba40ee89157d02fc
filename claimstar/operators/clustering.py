"""K-means clustering that reseeds empty clusters and iterates until assignments converge."""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Mapping

import numpy as np
from pyspark.ml.clustering import KMeans
from pyspark.ml.linalg import SparseVector, VectorUDT
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    array_min,
    avg,
    coalesce,
    col,
    desc,
    expr,
    inline,
    lit,
    struct,
    when,
)

from claimstar.runtime.scratch import new_scratch_path
from claimstar.schemas import columns

Centroids = Mapping[int, np.ndarray]

# Floating-point error can put a point up to this far from an identical centroid.
_DISTANCE_TOLERANCE = 1e-7


def fit_kmeans(
    points: DataFrame,
    num_features: int,
    k: int,
    tolerance: float = 0.005,
    seed: int = 0,
) -> DataFrame:
    """Add each point's ``cluster`` and its Euclidean ``distance`` from that cluster's centroid.

    Points are sparse vectors: ``axes`` holds the sorted indices, all below ``num_features``, and
    ``weights`` holds the values.

    MLlib's k-means may stop early or leave a cluster empty. This continues from its centroids until
    the fraction of points nearer to another centroid is at most ``tolerance``, and all clusters are
    used or no distinct point is left to seed one. ``points`` is scanned repeatedly and must not be
    empty.
    """
    # The block solver fails when there are fewer distinct points than clusters.
    kmeans = KMeans(k=k, maxIter=25, tol=1e-3, seed=seed, solver="row")
    centroids = dict(
        enumerate(kmeans.fit(_to_sparse_vectors(points, num_features)).clusterCenters())
    )
    while True:
        assigned = points.select("*", inline(array(_nearest_centroid(centroids))))
        means = _compute_centroids(assigned, num_features)
        if len(means) < k:
            farthest = assigned.orderBy(desc("distance"), "axes", "weights").first()
            if farthest["distance"] > _DISTANCE_TOLERANCE:
                empty_cluster = min(set(range(k)) - set(means))
                centroids = {cluster: centroids[cluster] for cluster in means}
                centroids[empty_cluster] = SparseVector(
                    num_features, farthest.axes, farthest.weights
                ).toArray()
                continue
        is_reassigned = _nearest_centroid(means)["cluster"] != col("cluster")
        if assigned.agg(avg(is_reassigned.cast("int"))).first()[0] <= tolerance:
            distances = (
                when(col("cluster") == c, _distance_to_centroid(mean))
                for c, mean in means.items()
            )
            return assigned.withColumn("distance", coalesce(*distances))
        centroids = means


def _to_sparse_vectors(points: DataFrame, num_features: int) -> DataFrame:
    """Build sparse vectors via a Parquet round trip, as MLlib has no column function for this."""
    spark = points.sparkSession
    path = new_scratch_path(spark, "vectors")
    vector_sql = f"named_struct('type', 0Y, 'size', {num_features}, 'indices', axes, 'values', weights)"
    points.selectExpr(f"{vector_sql} AS features").write.parquet(path)
    return spark.read.schema(columns(features=VectorUDT())).parquet(path)


def _distance_to_centroid(centroid: np.ndarray) -> Column:
    literal = (
        f"CAST(split('{','.join(map(repr, centroid.tolist()))}', ',') AS ARRAY<DOUBLE>)"
    )
    terms = f"zip_with(axes, weights, (axis, x) -> x * (x - 2 * {literal}[axis]))"
    squared = f"aggregate({terms}, {float(centroid @ centroid)!r}D, (total, term) -> total + term)"
    return expr(f"sqrt(greatest({squared}, 0))")


def _nearest_centroid(centroids: Centroids) -> Column:
    candidates = (
        struct(
            _distance_to_centroid(centroid).alias("distance"),
            lit(cluster).alias("cluster"),
        )
        for cluster, centroid in centroids.items()
    )
    return array_min(array(*candidates))


def _compute_centroids(assigned: DataFrame, num_features: int) -> Centroids:
    """Compute each cluster's mean, appending a constant feature of 1 to count its points."""
    entries = f"inline(arrays_zip(axes || array({num_features}), weights || array(1D))) AS (axis, weight)"
    sums = (
        assigned.selectExpr("cluster", entries).groupBy("cluster", "axis").sum("weight")
    )
    totals = defaultdict(lambda: np.zeros(num_features + 1))
    for cluster, feature_index, total in sums.collect():
        totals[cluster][feature_index] = total
    return {cluster: total[:-1] / total[-1] for cluster, total in totals.items()}
