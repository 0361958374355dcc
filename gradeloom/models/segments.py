"""Cluster students by attendance and grades, using k-means within each modality.

Lloyd's algorithm runs on Spark and updates both modalities in each iteration. It is initialised
from the best of many trials on a fixed-size grid summary, so it usually converges in one iteration.
"""

from __future__ import annotations

import math
from collections import defaultdict

import numpy as np
from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F

from gradeloom import rules
from gradeloom.functions.grading import is_valid_grade
from gradeloom.operators.correlation import PAIR_COLUMNS
from gradeloom.sources.scratch import checkpoint

NUM_SEGMENTS = 4

# Grid cells per axis, which bounds the summary to about 4,000 rows per modality.
GRID_CELLS = 64
NUM_INIT_TRIALS = 16

# K-means has converged when no centroid moves further than this, with both axes scaled to [0, 1].
CONVERGENCE_TOLERANCE = 1e-3
MAX_ITERATIONS = 100

Point = tuple[float, float]
Centroids = dict[str, list[Point]]


def assign_engagement_segments(
    pairs: DataFrame, num_segments: int = NUM_SEGMENTS, seed: int = 0
) -> DataFrame:
    """Assign each student a ``segmento``, numbered by attendance, and add that segment's centroid.

    A modality gets fewer than ``num_segments`` segments only if it has fewer distinct points.
    """
    points = checkpoint(
        pairs.filter(F.col("modalidad").isin(rules.MODALITIES))
        .filter(is_valid_grade(F.round("nota_promedio", 6)))
        .select(*PAIR_COLUMNS)
    ).selectExpr(
        "*", "tasa_asistencia AS x", f"nota_promedio / {rules.MAX_GRADE}D AS y"
    )
    centroids, clusters = _run_kmeans(
        points, _init_centroids(points, num_segments, seed), num_segments
    )

    profile = F.lit(None).cast(
        "struct<segmento:int,centro_asistencia:double,centro_nota:double>"
    )
    for modality, modality_clusters in clusters.items():
        for segment_id, cluster in enumerate(
            sorted(modality_clusters, key=lambda c: (c.x, c.y)), start=1
        ):
            segment_struct = F.expr(
                f"struct({segment_id} AS segmento, {cluster.x!r}D AS centro_asistencia,"
                f" {cluster.y * rules.MAX_GRADE!r}D AS centro_nota)"
            )
            in_cluster = F.expr(
                f"modalidad = '{modality}' AND nearest = {cluster.nearest}"
            )
            profile = F.when(in_cluster, segment_struct).otherwise(profile)
    assigned_df = points.withColumn("nearest", _nearest_centroid(centroids)).withColumn(
        "profile", profile
    )
    return assigned_df.select(*PAIR_COLUMNS, "profile.*")


def _run_kmeans(
    points: DataFrame, centroids: Centroids, num_segments: int
) -> tuple[Centroids, dict[str, list[Row]]]:
    """Run Lloyd's algorithm and return the last centroids used and the resulting clusters."""
    for _ in range(MAX_ITERATIONS):
        clusters = _group_by_modality(
            points.groupBy(
                "modalidad", _nearest_centroid(centroids).alias("nearest")
            ).agg(
                F.expr("avg(x) AS x"),
                F.expr("avg(y) AS y"),
                F.expr("min(struct(x, y)) AS lowest"),
                F.expr("max(struct(x, y)) AS highest"),
            )
        )
        new_centroids = {
            modality: _update_centroids(rows, num_segments)
            for modality, rows in clusters.items()
        }
        if all(
            _has_converged(centroids[key], clusters[key], new_centroids[key])
            for key in clusters
        ):
            return centroids, clusters
        centroids = new_centroids
    raise RuntimeError(f"Segments did not settle within {MAX_ITERATIONS} passes")


def _update_centroids(clusters: list[Row], num_segments: int) -> list[Point]:
    """Return the cluster means, splitting clusters at their two extremes if there are too few."""
    num_missing = num_segments - len(clusters)
    centroids = []
    for cluster in sorted(clusters, key=lambda cluster: cluster.nearest):
        if num_missing and math.dist(cluster.lowest, cluster.highest) > 0:
            centroids += [tuple(cluster.lowest), tuple(cluster.highest)]
            num_missing -= 1
        else:
            centroids.append((cluster.x, cluster.y))
    return centroids


def _has_converged(
    centroids: list[Point], clusters: list[Row], new_centroids: list[Point]
) -> bool:
    shifts = (
        math.dist(centroids[cluster.nearest], (cluster.x, cluster.y))
        for cluster in clusters
    )
    return len(new_centroids) == len(clusters) and max(shifts) <= CONVERGENCE_TOLERANCE


def _nearest_centroid(centroids: Centroids) -> Column:
    """Return the index of the nearest centroid within the row's modality."""
    nearest = F.expr("int(NULL)")
    for modality, modality_centroids in centroids.items():
        distances_sql = ", ".join(
            f"struct(pow(x - {x!r}D, 2) + pow(y - {y!r}D, 2) AS distance, {index} AS centre)"
            for index, (x, y) in enumerate(modality_centroids)
        )
        nearest_in_modality = F.expr(f"array_min(array({distances_sql})).centre")
        nearest = F.when(F.col("modalidad") == modality, nearest_in_modality).otherwise(
            nearest
        )
    return nearest


def _init_centroids(points: DataFrame, num_segments: int, seed: int) -> Centroids:
    cell_key = [F.floor(F.col(axis) * GRID_CELLS) for axis in ("x", "y")]
    grid = points.groupBy("modalidad", *cell_key).agg(
        F.expr("avg(x) AS x"), F.expr("avg(y) AS y"), F.expr("count(*) AS students")
    )
    centroids = {}
    for modality, cells in _group_by_modality(grid).items():
        summary = np.array([(cell.x, cell.y, cell.students) for cell in sorted(cells)])
        rng = np.random.default_rng(seed)
        trials = [
            _run_kmeans_trial(summary[:, :2], summary[:, 2], num_segments, rng)
            for _ in range(NUM_INIT_TRIALS)
        ]
        centroids[modality] = min(trials)[1]
    return centroids


def _run_kmeans_trial(
    cells: np.ndarray, weights: np.ndarray, num_segments: int, rng: np.random.Generator
) -> tuple[float, list[Point]]:
    """Run weighted k-means++ on the grid summary and return its cost and centroids."""

    def squared_distances(centroids: np.ndarray) -> np.ndarray:
        return ((cells[:, None, :] - centroids[None, :, :]) ** 2).sum(axis=2)

    centroids, sampling_weights = np.empty((0, 2)), weights
    while len(centroids) < num_segments and sampling_weights.any():
        centroids = np.vstack(
            [centroids, rng.choice(cells, p=sampling_weights / sampling_weights.sum())]
        )
        sampling_weights = weights * squared_distances(centroids).min(axis=1)

    cost = math.inf
    while (
        new_cost := float(
            weights @ (distances := squared_distances(centroids)).min(axis=1)
        )
    ) < cost:
        cost, nearest = new_cost, distances.argmin(axis=1)
        cluster_weights = [weights * (nearest == index) for index in np.unique(nearest)]
        centroids = np.array([w @ cells / w.sum() for w in cluster_weights])
    return cost, [tuple(centroid) for centroid in centroids.tolist()]


def _group_by_modality(summary: DataFrame) -> dict[str, list[Row]]:
    groups = defaultdict(list)
    for row in summary.collect():
        groups[row.modalidad].append(row)
    return groups
