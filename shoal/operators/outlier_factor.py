"""Local outlier factor (LOF; Breunig et al. 2000), which compares a point's local density with its neighbours'."""

from pyspark.sql import DataFrame

from shoal.functions.sql import double, aliased_columns, quote
from shoal.operators.joins import lookup_join
from shoal.operators.neighbors import nearest
from shoal.operators.segmentation import FeatureSpace
from shoal.operators.staging import checkpoint, materialize
from shoal.operators.tiles import TiledPoints, point_expr

TIE_TOLERANCE = 1e-9

# Without this lower bound, a point with many duplicates would have infinite density.
MIN_REACHABILITY_DISTANCE = 0.001


def local_outlier_factor(space: FeatureSpace, k: int) -> DataFrame:
    """Return each entity's `k_distance` to its k-th nearest other entity, and its `outlier_factor`.

    A factor near 1 indicates an inlier, and larger values indicate outliers. All entities within the
    k-distance are neighbours, so ties can yield more than k. Identical points are deduplicated into one
    weighted site, which keeps the neighbour lists short regardless of the number of duplicates.
    """
    coordinates = space.scale.columns
    sites = space.sites(k + 1)
    radius2_expr = f"pow(sqrt(core2) + {double(TIE_TOLERANCE)}, 2) AS _reach2"
    neighbors = nearest(
        TiledPoints.build(sites.select("_id", radius2_expr, point_expr(coordinates))),
        None,
    ).frame
    pairs = neighbors.selectExpr("_id", "inline(_near)").join(
        sites.frame.selectExpr("_id AS id", "copies", "core2"), "id"
    )
    reachability_expr = f"greatest(sqrt(dist2), sqrt(core2), {double(MIN_REACHABILITY_DISTANCE)}) AS reach"
    pairs = checkpoint(
        pairs.selectExpr(
            "_id", "id", "copies - int(id = _id) AS weight", reachability_expr
        )
    )

    densities = pairs.groupBy("_id").agg(
        *aliased_columns(density="sum(weight) / sum(weight * reach)")
    )
    factor_expr = (
        "sum(weight * density) / sum(weight) * (sum(weight * reach) / sum(weight))"
    )
    factors = (
        pairs.join(densities.toDF("id", "density"), "id")
        .groupBy("_id")
        .agg(*aliased_columns(outlier_factor=factor_expr))
    )
    scored = materialize(sites.frame.join(factors, "_id").drop("_id"))
    entities = lookup_join(
        space.points.frame.select(*map(quote, [space.key, *coordinates])),
        scored,
        coordinates,
    )
    return entities.selectExpr(
        quote(space.key), "sqrt(core2) AS k_distance", "outlier_factor"
    )
