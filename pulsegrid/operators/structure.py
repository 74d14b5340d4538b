"""Classification of vertical canopy structure using k-means on shot height profiles.

Each Lloyd iteration is one aggregation over all shots. To reduce iterations and avoid poor local optima, centroids
are initialized from the best of several runs on a coarse, fixed-size histogram of the profiles.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pulsegrid.functions.measures import decode_field
from pulsegrid.operators.regression import PROFILE, has_profile

BINS_PER_AXIS = 16
NUM_RESTARTS = 24
MAX_ITERATIONS = 100


def height_profiles(points: DataFrame) -> DataFrame:
    """Return the shots whose four profile heights are all valid, with those heights decoded."""
    return points.where(has_profile()).withColumns(
        {name: decode_field(name) for name in PROFILE}
    )


def fit_centroids(
    profiles: DataFrame, n_clusters: int = 5, tolerance: float = 0.005, seed: int = 0
) -> np.ndarray:
    """Fit k-means centroids to within ``tolerance`` of their cluster means, sorted by ascending ``rh95``."""
    bins = _build_histogram(profiles)
    if len(bins) == 0:
        return np.zeros((n_clusters, len(PROFILE)))
    rng = np.random.default_rng(seed)
    runs = (
        _weighted_kmeans(bins[:, 1:], bins[:, 0], n_clusters, rng)
        for _ in range(NUM_RESTARTS)
    )
    _, centroids = min(runs, key=lambda run: run[0])
    for _ in range(MAX_ITERATIONS):
        centroids = centroids[np.argsort(centroids[:, -1], kind="stable")]
        new_centroids = _lloyd_step(profiles, centroids)
        if np.abs(new_centroids - centroids).max() <= tolerance:
            return centroids
        centroids = new_centroids
    raise RuntimeError(
        f"The class centres did not settle within {MAX_ITERATIONS} steps."
    )


def assign_classes(profiles: DataFrame, centroids: np.ndarray) -> DataFrame:
    """Add the nearest centroid as ``class_id`` and the squared distance to it as ``cost``. Ties go to the lowest ID."""
    distances = [
        " + ".join(
            f"({name} - {value!r}D) * ({name} - {value!r}D)"
            for name, value in zip(PROFILE, centroid)
        )
        for centroid in centroids.tolist()
    ]
    cost = F.array_min("distances")
    return (
        profiles.withColumn("distances", F.expr(f"array({', '.join(distances)})"))
        .withColumns(
            {
                "class_id": (F.array_position("distances", cost) - 1).cast("int"),
                "cost": cost,
            }
        )
        .drop("distances")
    )


def summarize_classes(assignments: DataFrame, centroids: np.ndarray) -> DataFrame:
    """Return one row per class with its centroid, shot count and total cost."""
    class_id = F.col("id").cast("int")
    centroid_columns = (
        F.lit(column.tolist())[class_id].alias(name)
        for name, column in zip(PROFILE, centroids.T)
    )
    classes = assignments.sparkSession.range(0, len(centroids), 1, 1).select(
        class_id.alias("class_id"), *centroid_columns
    )
    totals = assignments.groupBy("class_id").agg(
        F.count("*").alias("n_shots"), F.sum("cost").alias("cost")
    )
    return classes.join(totals, "class_id", "left").fillna(0)


def _build_histogram(profiles: DataFrame) -> np.ndarray:
    """Collect the count and mean profile of each non-empty bin. There are at most 17**4 bins."""
    spans = profiles.agg(*(F.max(name) - F.min(name) for name in PROFILE)).first()
    bins = [
        F.floor(F.col(name) * (BINS_PER_AXIS / (span or 1.0)))
        for name, span in zip(PROFILE, spans)
    ]
    bin_stats = (
        profiles.groupBy(*bins).agg(F.count("*"), *map(F.avg, PROFILE)).collect()
    )
    return np.array([row[len(PROFILE) :] for row in sorted(bin_stats)], dtype=float)


def _lloyd_step(profiles: DataFrame, centroids: np.ndarray) -> np.ndarray:
    """Update each centroid to its cluster mean, and reseed the first empty cluster with the highest-cost shot."""
    assignments = assign_classes(profiles, centroids)
    new_centroids = centroids.copy()
    means = {
        class_id: mean
        for class_id, *mean in assignments.groupBy("class_id").avg(*PROFILE).collect()
    }
    new_centroids[list(means)] = list(means.values())
    if len(means) < len(centroids):
        farthest_shot = assignments.agg(F.max(F.struct("cost", *PROFILE))).first()[0]
        if farthest_shot.cost > 1e-18:
            new_centroids[min(set(range(len(centroids))) - set(means))] = farthest_shot[
                1:
            ]
    return new_centroids


def _weighted_kmeans(
    points: np.ndarray, weights: np.ndarray, n_clusters: int, rng: np.random.Generator
) -> tuple[float, np.ndarray]:
    """Run weighted k-means with k-means++ seeding (Arthur and Vassilvitskii, 2007). Return the cost and centroids."""

    def squared_distances(centroids: np.ndarray) -> np.ndarray:
        return ((points[:, None] - centroids) ** 2).sum(axis=2)

    centroids = points[:0]
    while len(centroids) < n_clusters:
        sampling_weights = weights * (
            squared_distances(centroids).min(axis=1) + 1e-18 if len(centroids) else 1.0
        )
        centroids = np.vstack(
            [centroids, rng.choice(points, p=sampling_weights / sampling_weights.sum())]
        )
    for _ in range(MAX_ITERATIONS):
        member_weights = (
            squared_distances(centroids).argmin(axis=1)
            == np.arange(n_clusters)[:, None]
        ) * weights
        weight_sums = member_weights.sum(axis=1, keepdims=True)
        centroids, previous = (
            np.where(
                weight_sums > 0,
                member_weights @ points / np.maximum(weight_sums, 1),
                centroids,
            ),
            centroids,
        )
        if np.allclose(centroids, previous):
            break
    return float(weights @ squared_distances(centroids).min(axis=1)), centroids
