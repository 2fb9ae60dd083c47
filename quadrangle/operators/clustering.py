"""Deterministic k-means: Lloyd's algorithm with one run per feature, all updated in the same pass over the data.

MLlib's k-means is initialised randomly and does not accept initial centres. Initialising each run with the quantile
buckets of one feature makes the result independent of partitioning, and never worse than any initial clustering.
Only the centres are collected to the driver.
"""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_min,
    avg,
    col,
    floor,
    from_json,
    greatest,
    lit,
    posexplode,
    sqrt,
    struct,
    transform,
    zip_with,
)

from quadrangle.operators.sliced import SlicedWindow, sum_before, sum_overall

_CONVERGENCE_TOLERANCE = 1e-12


def _initialise_clusters(points: DataFrame, k: int) -> DataFrame:
    """Sort the points by each feature (indexed by ``start``) and split them into k near-equal clusters, larger first."""
    feature_values = points.select("*", posexplode("point").alias("start", "value"))
    ranked = SlicedWindow(["start"], ["value", "name"]).apply(
        feature_values, position=sum_before(lit(1)), n=sum_overall(lit(1))
    )
    base_size = floor(col("n") / k)
    remainder = col("n") % k
    position = col("position")
    cluster = greatest(
        floor(position / (base_size + 1)), floor((position - remainder) / base_size)
    )
    return ranked.select(
        "name",
        "point",
        "start",
        cluster.cast("int").alias("cluster"),
        lit(0.0).alias("squared"),
    )


def _nearest_centre(centres: Column) -> Column:
    """Return the index (``cluster``) and ``squared`` distance of the centre nearest to ``point``."""

    def distance_to_centre(centre: Column, cluster: Column) -> Column:
        squared_diffs = zip_with("point", centre, lambda x, y: (x - y) * (x - y))
        return struct(
            aggregate(squared_diffs, lit(0.0), lambda acc, x: acc + x).alias("squared"),
            cluster.alias("cluster"),
        )

    return array_min(transform(centres, distance_to_centre))


def _array_literal(centres: np.ndarray) -> Column:
    """Convert an n-dimensional array to a single constant, which is much faster to build than one literal per element."""
    return from_json(
        lit(str(centres.tolist())),
        "array<" * centres.ndim + "double" + ">" * centres.ndim,
    )


def _update_centres(clusters: Sequence[Row], k: int) -> list[list[float]]:
    """Return one run's updated centres. Empty clusters are reseeded with the point farthest from its assigned centre."""
    means = {row.cluster: row.mean for row in clusters}
    farthest_point = max(row.farthest for row in clusters).point
    return [means.get(cluster, farthest_point) for cluster in range(k)]


def k_means(
    df: DataFrame, id_column: str, features: Sequence[str], k: int
) -> DataFrame:
    """Return each row's id and features, with its ``cluster`` and its ``distance`` to that cluster's centre.

    ``id_column`` must be unique. There are k non-empty clusters, or one per distinct point if there are fewer than k
    distinct points. Clusters are numbered from 1 in order of their smallest id.
    """
    if k < 1:
        raise ValueError(f"there must be at least one cluster, not {k}")
    points = df.select(col(id_column).alias("name"), array(*features).alias("point"))
    coordinates = [
        col("point")[index].alias(feature) for index, feature in enumerate(features)
    ]
    k = points.select("point").distinct().limit(k).count()
    if k == 0:
        return df.select(
            id_column, *features, lit(1).alias("cluster"), lit(0.0).alias("distance")
        )

    nearest = _nearest_centre(col("centres")).alias("nearest")
    aggregations = [
        array(*map(avg, coordinates)).alias("mean"),
        F.sum("squared").alias("spread"),
        F.max(struct("squared", "point")).alias("farthest"),
        F.min("name").alias("first_name"),
    ]
    assignments = _initialise_clusters(points, k)
    centres = np.inf
    while True:
        cluster_stats = (
            assignments.groupBy("start", "cluster").agg(*aggregations).collect()
        )
        runs = [
            [row for row in cluster_stats if row.start == run_index]
            for run_index in range(len(features))
        ]
        previous_centres = centres
        centres = np.array([_update_centres(clusters, k) for clusters in runs])
        if np.abs(centres - previous_centres).max() <= _CONVERGENCE_TOLERANCE:
            break
        points_per_run = points.select(
            "*", posexplode(_array_literal(centres)).alias("start", "centres")
        )
        assignments = points_per_run.select("name", "point", "start", nearest).select(
            "name", "point", "start", "nearest.*"
        )

    best_run = min(
        runs, key=lambda clusters: round(sum(row.spread for row in clusters), 12)
    )
    sorted_centres = np.array(
        [row.mean for row in sorted(best_run, key=lambda row: row.first_name)]
    )
    return points.select(
        "*", _nearest_centre(_array_literal(sorted_centres)).alias("nearest")
    ).select(
        col("name").alias(id_column),
        *coordinates,
        (col("nearest.cluster") + 1).alias("cluster"),
        sqrt("nearest.squared").alias("distance"),
    )
