"""K-means segmentation that assigns every entity to a segment."""

from dataclasses import dataclass
from functools import partial

import numpy as np
from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame

from shoal.errors import ConvergenceError
from shoal.functions.sql import (
    double,
    aliased_columns,
    quote,
    quote_all,
    squared_distance,
)
from shoal.learning.inputs import repartition_deterministically
from shoal.operators.segmentation import FeatureSpace
from shoal.session import run_concurrently

# Convergence tolerance: the maximum distance, in z-scores, between a centroid and the mean of its members.
TOLERANCE = 0.005
MAX_ITERATIONS = 200


@dataclass(frozen=True)
class Centroids:
    """Segment centroids over the given coordinate columns, one row per segment."""

    coordinates: list[str]
    points: np.ndarray

    def assign(self, df: DataFrame) -> DataFrame:
        """Append each row's nearest `segment`, that segment's `center`, and the `distance` to it."""
        columns = [quote(column) for column in self.coordinates]
        literals = [[double(value) for value in point] for point in self.points]
        candidates = [
            f"struct({squared_distance(columns, point)} AS dist2, {segment} AS segment)"
            for segment, point in enumerate(literals)
        ]
        centroids_sql = ", ".join(f"array({', '.join(point)})" for point in literals)
        return df.selectExpr(
            "*", f"array_min(array({', '.join(candidates)})) AS _best"
        ).selectExpr(
            "* EXCEPT (_best)",
            "_best.segment",
            f"array({centroids_sql})[_best.segment] AS center",
            "sqrt(_best.dist2) AS distance",
        )


def fit_kmeans(
    space: FeatureSpace, k: int, restarts: int = 5, seed: int = 0
) -> Centroids:
    """Fit k-means `restarts` times and return the lowest-cost centroids, ordered by smallest member key.

    No segment is empty, and there are k segments unless the data has fewer than k distinct points.
    """
    if k < 2:
        raise ValueError(f"k must be at least 2, not {k}")
    space.require_rows(1)
    coordinates = space.scale.columns
    columns = map(quote, [space.key, *coordinates])
    points = repartition_deterministically(
        space.points.select(*columns, f"array({quote_all(coordinates)}) AS point"),
        space.key,
    )
    vectors = points.select(array_to_vector(points.point).alias("features"))

    estimator = KMeans(k=k, initSteps=3, tol=TOLERANCE, maxIter=MAX_ITERATIONS)
    runs = [
        partial(estimator.fit, vectors, {estimator.seed: seed + run})
        for run in range(restarts)
    ]
    models = run_concurrently(points.sparkSession, *runs)
    # Round the costs so that floating-point noise counts as a tie, which resolves to the earlier run.
    best_model = min(
        models, key=lambda model: float(f"{model.summary.trainingCost:.9g}")
    )
    return _refine_centroids(
        points,
        space.key,
        Centroids(coordinates, np.array(best_model.clusterCenters())),
        k,
    )


def _refine_centroids(
    points: DataFrame, key: str, centroids: Centroids, k: int
) -> Centroids:
    """Run k-means iterations until convergence, reseeding any missing centroid at the farthest point."""
    aggregates = aliased_columns(
        mean=f"array({', '.join(f'avg({quote(column)})' for column in centroids.coordinates)})",
        first=f"min(struct({quote(key)}))",
        farthest="max(struct(distance, point))",
        is_mixed="min(point) != max(point)",
    )
    for _ in range(MAX_ITERATIONS):
        segments = (
            centroids.assign(points)
            .groupBy("segment")
            .agg(*aggregates)
            .orderBy("first")
            .take(k)
        )
        current = centroids.points[[segment.segment for segment in segments]]
        means = [segment.mean for segment in segments]
        reseed_candidates = [
            segment.farthest for segment in segments if segment.is_mixed
        ]
        if len(segments) < k and reseed_candidates:
            means.append(max(reseed_candidates).point)
        elif np.linalg.norm(current - means, axis=1).max() <= TOLERANCE:
            if np.array_equal(current, centroids.points):
                return centroids
            means = current
        centroids = Centroids(centroids.coordinates, np.array(means))
    raise ConvergenceError(
        f"The k-means centres still move after {MAX_ITERATIONS} passes"
    )
