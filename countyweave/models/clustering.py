"""Deterministic k-means clustering."""

import math
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, avg, broadcast, expr, lit

from countyweave.operators.skew import repartition_evenly
from countyweave.session import map_in_parallel
from countyweave.storage.scratch import materialize

MAX_ITERATIONS = 100
# A fit has converged when an iteration reduces its cost by less than this fraction.
TOLERANCE = 1e-4
# A single initialisation may waste a cluster on a mild outlier; the best of several rarely does.
NUM_STARTS = 3

Centroids = list[Sequence[float]]


def assign_clusters(
    points: DataFrame, id_col: str, features: Sequence[str], k: int, seed: int
) -> DataFrame:
    """Run k-means and add a ``cluster`` column numbered from 1 to ``k``.

    Spark's built-in k-means samples initial centroids per partition and does not accept custom ones. Here they
    are sampled by hashing ``id_col``, so the result is independent of partitioning and Spark cluster size.
    Each iteration runs one distributed aggregation and collects one row per cluster.
    """
    points = materialize(repartition_evenly(points, id_col), "points")
    if k == 1 or points.isEmpty():
        return points.withColumn("cluster", lit(1))

    def fit(run_index: int) -> tuple[float, Centroids]:
        means, cost = [], math.inf
        for _ in range(MAX_ITERATIONS):
            centroids = _add_missing_centroids(
                means, points, id_col, features, k, seed * NUM_STARTS + run_index
            )
            aggs = array([avg(feature) for feature in features]).alias("mean"), F.sum(
                "gap"
            ).alias("cost")
            stats = sorted(
                _with_nearest_centroid(points, features, centroids)
                .groupBy("cluster")
                .agg(*aggs)
                .collect()
            )
            means = [
                list(map(_round_for_determinism, cluster.mean)) for cluster in stats
            ]
            previous_cost = cost
            cost = _round_for_determinism(sum(cluster.cost for cluster in stats))
            if len(means) == len(centroids) and cost >= previous_cost * (1 - TOLERANCE):
                break
        return cost, centroids

    _, best_centroids = min(
        map_in_parallel(points.sparkSession, fit, range(NUM_STARTS))
    )
    return _with_nearest_centroid(points, features, best_centroids).drop("gap")


def cluster_means(points: DataFrame, features: Sequence[str]) -> DataFrame:
    """Return each cluster's ``size`` and a ``mean_<feature>`` column per feature."""
    means = [expr(f"avg({feature}) AS mean_{feature}") for feature in features]
    return points.groupBy("cluster").agg(expr("count(*) AS size"), *means)


def with_centroid_distance(
    points: DataFrame, means: DataFrame, features: Sequence[str]
) -> DataFrame:
    """Add each point's Euclidean ``distance`` from its cluster's mean. ``means`` has one row per cluster."""
    squares = " + ".join(f"pow({feature} - mean_{feature}, 2)" for feature in features)
    return points.join(broadcast(means), "cluster").selectExpr(
        *points.columns, f"sqrt({squares}) AS distance"
    )


def _add_missing_centroids(
    centroids: Centroids,
    points: DataFrame,
    id_col: str,
    cols: Sequence[str],
    k: int,
    seed: int,
) -> Centroids:
    """Sample centroids weighted by squared distance (k-means++) until there are ``k`` or no candidates remain."""
    centroids = list(centroids)
    while len(centroids) < k:
        df = (
            _with_nearest_centroid(points, cols, centroids)
            if centroids
            else points.withColumn("gap", lit(1.0))
        )
        uniform = f"(shiftrightunsigned(xxhash64({seed:d}L, {len(centroids)}, {id_col}), 12) + 0.5D) / {2**52}"
        scored = df.filter("gap > 0").selectExpr(
            f"struct(ln({uniform}) / gap, array({', '.join(cols)}) AS spot) AS bid"
        )
        sampled = scored.agg(F.max("bid")).first()[0]
        if sampled is None:
            break
        centroids.append(sampled.spot)
    return centroids


def _with_nearest_centroid(
    points: DataFrame, features: Sequence[str], centroids: Centroids
) -> DataFrame:
    """Add the nearest centroid's number as ``cluster`` and the squared distance to it as ``gap``."""

    def build_candidate_sql(cluster_id: int, centroid: Sequence[float]) -> str:
        squares = " + ".join(
            f"pow({col} - ({float(x)!r}D), 2)"
            for col, x in zip(features, centroid, strict=True)
        )
        return f"struct({squares} AS gap, {cluster_id} AS cluster)"

    candidates = ", ".join(
        build_candidate_sql(i, centroid) for i, centroid in enumerate(centroids, 1)
    )
    return points.selectExpr("*", f"array_min(array({candidates})) AS nearest").select(
        *points.columns, "nearest.*"
    )


def _round_for_determinism(value: float) -> float:
    """Round to nine significant digits so that summation order does not affect the result."""
    return float(f"{value:.9g}")
