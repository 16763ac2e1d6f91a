"""Cheaper approximations of the exact searches, each with a documented accuracy trade-off."""

import math
from collections.abc import Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import arrow_udf, xxhash64

from shoal.functions.arrow import to_transposed_matrix, to_list_array
from shoal.functions.sql import double, in_sample, aliased_columns, quote
from shoal.operators.boxtree import kd_order
from shoal.operators.dbscan import cluster_validated_points, validate_parameters
from shoal.operators.joins import lookup_join
from shoal.operators.neighbors import nearest, sum_within
from shoal.operators.segmentation import FeatureSpace, k_distances
from shoal.operators.staging import Sized, materialize
from shoal.operators.tiles import GROUP_SPACING, TiledPoints, point_expr, with_ids

# With this many sampled rows, a quantile's rank has a standard error of at most 0.004.
SAMPLE_ROWS = 16_000

# Target bucket size. For each rotation, a vector is compared with the others in its bucket.
BUCKET_ROWS = 1024


def sampled_k_distances(
    space: FeatureSpace, k: int, sample_rows: int = SAMPLE_ROWS
) -> Sized:
    """Compute `k_distance` for a deterministic sample of about `sample_rows` entities.

    The neighbor search covers all entities, since searching only the sample would overestimate distances.
    """
    space.require_rows(k)
    columns = "_id", point_expr(space.scale.columns)
    sampled_df = space.points.frame.filter(
        in_sample(f"{quote(space.key)}, 'curve'", sample_rows / space.points.rows)
    )
    queries = materialize(sampled_df.selectExpr(*columns, "0L AS _group"))
    return k_distances(
        nearest(TiledPoints.build(space.points.select(*columns)), k, queries), k
    )


def approximate_neighbor_counts(
    space: FeatureSpace, radius: float, slack: float = 0.1
) -> DataFrame:
    """Estimate `n_neighbors` for each entity, including the entity itself.

    The estimate lies between the exact counts for `radius * (1 - slack)` and `radius * (1 + slack)`.
    """
    _validate_radius_and_slack(radius, slack)
    points, grid_cols = _snap_to_grid(space, move=radius * slack / 4)
    grid_points = materialize(
        with_ids(points.groupBy(*grid_cols).agg(*aliased_columns(_value="count(*)")))
    )
    index = TiledPoints.build(grid_points.select("*", point_expr(grid_cols)))
    counts = sum_within(index, radius * (1 - slack / 2), radius * slack).select(
        *grid_cols, "_total AS n_neighbors"
    )
    return lookup_join(points, counts, grid_cols).drop(*grid_cols)


def approximate_dbscan(
    space: FeatureSpace, eps: float, min_samples: int, slack: float = 0.1
) -> DataFrame:
    """Assign each entity a `cluster`. The result lies between exact DBSCAN at `eps` and at `eps * (1 + slack)`.

    Points are snapped to a fine grid and capped at `min_samples` per grid position, since further duplicates
    cannot change the result. Search cost is then bounded by the occupied volume rather than the row count.
    """
    _validate_radius_and_slack(eps, slack)
    validate_parameters(eps, min_samples)
    points, grid_cols = _snap_to_grid(space, move=eps * slack / 4)
    grid_points = points.groupBy(*grid_cols).agg(
        *aliased_columns(first=f"min({quote(space.key)})", copies="count(*)")
    )
    capped_df = grid_points.selectExpr(
        *grid_cols,
        "first",
        f"explode(sequence(1, least(copies, {min_samples}))) AS copy",
    )
    clustered = cluster_validated_points(
        materialize(with_ids(capped_df)),
        "first",
        grid_cols,
        eps * (1 + slack / 2),
        min_samples,
    )
    labels = clustered.derive(
        clustered.frame.filter("copy = 1").select(*grid_cols, "cluster")
    )
    return lookup_join(points, labels, grid_cols).drop(*grid_cols)


def approximate_most_similar(
    vectors: DataFrame,
    key_col: str,
    vector_col: str,
    k: int,
    num_rotations: int = 4,
    seed: int = 0,
) -> DataFrame:
    """Find `k` approximate nearest neighbors for each vector, identified by an integer `key_col`.

    Returns the key with each neighbor's `rank`, `similar_id` and exact `distance`.

    In high dimensions an exact search must scan most tiles. To keep the cost linear, vectors are tiled
    once per random rotation and compared only within small buckets. A neighbor missed in one
    rotation is likely to be found in another.
    """
    df = vectors.selectExpr(
        f"bigint({quote(key_col)}) AS key", f"{quote(vector_col)} AS vector"
    )
    df = df.selectExpr("*", f"explode(sequence(0, {num_rotations - 1})) AS rotation")

    @arrow_udf("array<double>")
    def rotate(vector: pa.Array, rotation: pa.Array) -> pa.Array:
        coords = to_transposed_matrix(vector)
        rotation_ids = rotation.to_numpy()
        bases = np.linalg.qr(
            np.random.default_rng(seed).normal(
                size=(num_rotations, len(coords), len(coords))
            )
        ).Q
        points = np.column_stack(
            [
                rotation_ids * GROUP_SPACING,
                np.einsum("nij,jn->ni", bases[rotation_ids], coords),
            ]
        )
        return to_list_array(
            np.arange(len(rotation_ids)).repeat(points.shape[1]),
            pa.array(points.ravel()),
            len(rotation_ids),
        )

    points = df.withColumns(
        {"_id": xxhash64("key", "rotation"), "_point": rotate("vector", "rotation")}
    )
    schema = "key bigint, distance double, similar_id bigint"
    candidates = TiledPoints.build(materialize(points)).each_tile(
        lambda tile: _nearest_in_buckets(tile, k), schema
    )
    top_k_expr = f"slice(sort_array(collect_set(struct(distance, similar_id))), 1, {k})"
    ranked_df = (
        candidates.groupBy("key")
        .agg(*aliased_columns(best=top_k_expr))
        .selectExpr("key", "posexplode(best) AS (place, other)")
    )
    return ranked_df.selectExpr(
        f"key AS {quote(key_col)}",
        "place + 1 AS rank",
        "other.similar_id",
        "other.distance",
    )


def _nearest_in_buckets(tile: pa.Table, k: int) -> pa.Table:
    tile = tile.sort_by("key")
    keys = tile["key"].to_numpy()
    rotation_ids = tile["rotation"].to_numpy()
    vectors = to_transposed_matrix(tile["vector"]).T
    points = to_transposed_matrix(tile["_point"])
    pairs = []
    for indices in (
        np.flatnonzero(rotation_ids == rotation_id)
        for rotation_id in np.unique(rotation_ids)
    ):
        indices = indices[kd_order(points[:, indices], BUCKET_ROWS)]
        for start in range(0, len(indices), BUCKET_ROWS):
            bucket = indices[start : start + BUCKET_ROWS]
            candidates = indices[max(min(start, len(indices) - BUCKET_ROWS), 0) :][
                :BUCKET_ROWS
            ]
            scores = (vectors[candidates] ** 2).sum(axis=1) - 2 * vectors[
                bucket
            ] @ vectors[candidates].T
            num_neighbors = min(k + 1, len(candidates))
            neighbors = candidates[
                np.argpartition(scores, num_neighbors - 1, axis=1)[:, :num_neighbors]
            ]
            pairs.append([bucket.repeat(num_neighbors), neighbors.ravel()])
    query, neighbor = np.hstack(pairs)
    distance = np.sqrt(
        sum((coords[query] - coords[neighbor]) ** 2 for coords in vectors.T)
    )
    return pa.table(
        {"key": keys[query], "distance": distance, "similar_id": keys[neighbor]}
    ).filter(query != neighbor)


def _snap_to_grid(space: FeatureSpace, move: float) -> tuple[DataFrame, Sequence[str]]:
    """Round points to a grid, displacing each by less than `move`. Return the keyed points and grid column names."""
    step = double(1.999 * move / math.sqrt(len(space.scale.columns)))
    grid_exprs = {
        f"_grid{axis}": f"rint({quote(name)} / {step}) * {step} + 0D"
        for axis, name in enumerate(space.scale.columns)
    }
    return space.points.frame.select(
        quote(space.key), *aliased_columns(**grid_exprs)
    ), list(grid_exprs)


def _validate_radius_and_slack(radius: float, slack: float) -> None:
    if not (radius > 0 and 0 < slack < 1):
        raise ValueError(
            f"The radius must be above 0 and the slack between 0 and 1, not {radius} and {slack}"
        )
