"""Cluster employees by their observed weekday attendance.

Uses k-means, with Lloyd iterations run as Spark aggregations over all employees. To converge in
few iterations, the initial centroids are the best of several runs on a fixed-grid summary of the
profiles. Unlike sampled initialisation, this gives the same clusters under any partitioning.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from deskledger.learning.training import SEED
from deskledger.runtime import materialize

WEEKDAYS = ["monday", "tuesday", "wednesday", "thursday", "friday"]
# At most 7^5 = 16,807 grid cells, regardless of the number of employees.
GRID_STEPS = 6
NUM_INITS = 12
# The clustering has converged when at most this fraction of employees would be reassigned.
CONVERGENCE_TOLERANCE = 0.005


def _init_centroids(
    points: np.ndarray, weights: np.ndarray, num_clusters: int
) -> np.ndarray:
    """Return the best centroids from several weighted k-means++ runs on the grid summary."""
    if len(points) <= num_clusters:
        return points
    rng = np.random.default_rng(SEED)

    def squared_distances(centroids: np.ndarray) -> np.ndarray:
        return ((points[:, None] - centroids) ** 2).sum(axis=2)

    def run_kmeans() -> np.ndarray:
        centroids, sampling_weights = points[:0], weights
        for _ in range(num_clusters):
            centroids = np.vstack(
                [
                    centroids,
                    rng.choice(points, p=sampling_weights / sampling_weights.sum()),
                ]
            )
            sampling_weights = weights * squared_distances(centroids).min(axis=1)
        for _ in range(15):
            assignments = squared_distances(centroids).argmin(axis=1)
            member_weights = weights * (assignments == np.unique(assignments)[:, None])
            centroids = (
                member_weights @ points / member_weights.sum(axis=1, keepdims=True)
            )
        return centroids

    runs = (run_kmeans() for _ in range(NUM_INITS))
    return min(
        runs, key=lambda centroids: weights @ squared_distances(centroids).min(axis=1)
    )


def _squared_distances(centroids: np.ndarray) -> str:
    def squared_distance_expr(centroid: np.ndarray) -> str:
        pairs = zip(WEEKDAYS, centroid.tolist(), strict=True)
        return " + ".join(f"pow({day} - {share!r}D, 2)" for day, share in pairs)

    return f"array({', '.join(map(squared_distance_expr, centroids))})"


def _nearest_centroid_expr(centroids: np.ndarray) -> str:
    distances = _squared_distances(centroids)
    return f"int(array_position({distances}, array_min({distances})) - 1)"


def _group_means(
    profiles_df: DataFrame, group_expr: str
) -> tuple[np.ndarray, np.ndarray]:
    """Return each non-empty group's mean profile and size. Decimals keep sums order-independent."""
    means = (F.expr(f"double(avg(cast({day} as decimal(18, 17))))") for day in WEEKDAYS)
    groups = profiles_df.groupBy(F.expr(group_expr)).agg(F.count("*"), *means).collect()
    stats = np.array([row[1:] for row in sorted(groups)]).reshape(-1, 1 + len(WEEKDAYS))
    return stats[:, 1:], stats[:, 0]


def _find_farthest_profile(profiles_df: DataFrame, centroids: np.ndarray) -> list:
    """Return the profile farthest from its nearest centroid, or ``[]`` if all match a centroid."""
    distances_df = profiles_df.selectExpr(
        *WEEKDAYS, f"array_min({_squared_distances(centroids)}) as gap"
    )
    return (
        distances_df.filter("gap > 1e-20")
        .orderBy(F.desc("gap"), *WEEKDAYS)
        .drop("gap")
        .take(1)
    )


def _run_lloyd_iterations(
    profiles_df: DataFrame, centroids: np.ndarray, num_clusters: int
) -> tuple[np.ndarray, np.ndarray]:
    """Run Lloyd's algorithm and return the centroids used for assignment and the cluster means."""
    while True:
        means, _ = _group_means(profiles_df, _nearest_centroid_expr(centroids))
        if len(means) < num_clusters and (
            outlier := _find_farthest_profile(profiles_df, means)
        ):
            centroids = np.vstack([means, outlier])
            continue
        reassignment_rate = f"avg(double({_nearest_centroid_expr(centroids)} != {_nearest_centroid_expr(means)}))"
        if (
            len(means) == len(centroids)
            and profiles_df.selectExpr(reassignment_rate).first()[0]
            <= CONVERGENCE_TOLERANCE
        ):
            return centroids, means
        centroids = means


def cluster_attendance_profiles(
    patterns_df: DataFrame, num_clusters: int = 6
) -> DataFrame:
    """Return each employee's Monday-to-Friday attendance profile, cluster and centroid."""
    shares = (
        F.expr(f"max(if(weekday_mon0 = {index}, attend_share, 0)) as {day}")
        for index, day in enumerate(WEEKDAYS)
    )
    profiles_df = materialize(patterns_df.groupBy("emp_id").agg(*shares))
    grid_cell_expr = " + ".join(
        f"rint({day} * {GRID_STEPS}) * {(GRID_STEPS + 1) ** index}"
        for index, day in enumerate(WEEKDAYS)
    )
    points, weights = _group_means(profiles_df, grid_cell_expr)
    if len(points):
        centroids, means = _run_lloyd_iterations(
            profiles_df, _init_centroids(points, weights, num_clusters), num_clusters
        )
    else:
        centroids = means = np.zeros((1, len(WEEKDAYS)))
    return profiles_df.selectExpr(
        "*", f"{_nearest_centroid_expr(centroids)} as cluster"
    ).select(
        "emp_id",
        F.array(*WEEKDAYS).alias("profile"),
        "cluster",
        F.lit(means.tolist())[F.col("cluster")].alias("centre"),
        F.expr(f"sqrt({_squared_distances(means)}[cluster]) as distance"),
    )
