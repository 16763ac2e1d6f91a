"""Distance-based analysis of a segmentation: cluster quality, representative members and outliers."""

from pyspark.sql import DataFrame
from pyspark.sql.types import IntegralType

from shoal.functions.sql import OUTLIER, aliased_columns, quote, squared_distance
from shoal.operators.joins import lookup_join
from shoal.operators.neighbors import nearest
from shoal.operators.ordering import with_row_numbers, top_rows
from shoal.operators.segmentation import FeatureSpace, Segmentation
from shoal.operators.staging import Sized, materialize
from shoal.operators.tiles import TiledPoints, point_expr
from shoal.session import run_concurrently


def find_most_similar(space: FeatureSpace, k: int, among: str = "true") -> DataFrame:
    """Filter entities by the SQL predicate `among` and return each one's `k` nearest neighbours, excluding itself."""
    key = quote(space.key)
    points = materialize(
        space.points.frame.filter(among).selectExpr(
            key, "_id", point_expr(space.scale.columns)
        )
    )
    knn = nearest(TiledPoints.build(points), k + 1).frame
    neighbors_expr = f"slice(filter(_near, point -> point.id != _id), 1, {k})"
    ranked = knn.selectExpr(
        key, f"posexplode({neighbors_expr}) AS (place, other)"
    ).selectExpr("*", "other.id AS _id")
    joined = lookup_join(ranked, points.select("_id", f"{key} AS similar_id"), ["_id"])
    return joined.selectExpr(
        key, "place + 1 AS rank", "similar_id", "sqrt(other.dist2) AS distance"
    )


def cluster_quality(segmentation: Segmentation) -> DataFrame:
    """Compute each cluster's `size`, `radius`, `separation` from the nearest other centroid, and `silhouette`.

    The silhouette uses squared distances, so a point's mean squared distance to a cluster equals its
    squared distance to the centroid plus the cluster's squared radius. Adding the radius as an extra
    centroid coordinate turns finding the closest other cluster into a nearest-neighbour search, which
    avoids cross joining points with points or with clusters.
    """
    coordinates = segmentation.space.scale.columns
    members, centroids = _compute_centroid_distances(segmentation)
    cluster_stats = members.groupBy("cluster").agg(
        *aliased_columns(size="count(*)", radius="sqrt(avg(centre_dist2))")
    )
    clusters = materialize(centroids.frame.join(cluster_stats, "cluster"))
    centroid_cols = centroids.frame.columns[1:]

    def compute_separations() -> DataFrame:
        points = clusters.select(
            "cluster", "size", "radius", "cluster AS _id", point_expr(centroid_cols)
        )
        knn = nearest(TiledPoints.build(points), 2).frame
        return knn.selectExpr(
            "cluster", "size", "radius", "sqrt(get(_near, 1).dist2) AS separation"
        )

    def compute_silhouettes() -> DataFrame:
        augmented_centroids = TiledPoints.build(
            clusters.select("cluster AS _id", point_expr([*centroid_cols, "radius"]))
        )
        padded_members = members.selectExpr("*", "0D AS _height")
        queries = padded_members.selectExpr(
            "_id", "cluster", "centre_dist2", point_expr([*coordinates, "_height"])
        )
        knn = nearest(
            augmented_centroids, 2, segmentation.space.points.derive(queries)
        ).frame
        distances = lookup_join(
            knn, clusters.select("cluster", "size", "radius"), ["cluster"]
        ).selectExpr(
            "cluster",
            "try_divide((centre_dist2 + radius * radius) * size, size - 1) AS own",
            "get(filter(_near, centre -> centre.id != cluster), 0).dist2 AS other",
        )
        score_expr = "if(other IS NULL, null, coalesce(try_divide(other - own, greatest(own, other)), 0D))"
        return distances.groupBy("cluster").agg(
            *aliased_columns(silhouette=f"avg({score_expr})")
        )

    separations, silhouettes = run_concurrently(
        members.sparkSession, compute_separations, compute_silhouettes
    )
    return separations.join(silhouettes, "cluster")


def cluster_representatives(segmentation: Segmentation, k: int) -> DataFrame:
    """Return the `k` members nearest to each cluster's centroid, with their `rank` and `distance`."""
    members, _ = _compute_centroid_distances(segmentation)
    columns = [quote(column) for column in segmentation.space.columns]
    representatives = top_rows(
        members, ["cluster"], f"centre_dist2, {quote(segmentation.space.key)}", k
    )
    representatives = segmentation.space.described(
        representatives, "cluster", "rank", "centre_dist2"
    )
    return representatives.selectExpr(
        "cluster", "rank", *columns, "sqrt(centre_dist2) AS distance"
    )


def explain_outliers(segmentation: Segmentation) -> DataFrame:
    """For each outlier, return the nearest core point's cluster and distance, and the feature that differs most.

    `main_feature` has the largest absolute z-score difference, and `gap` is the signed difference.
    Ties between core points are broken by lowest key, and ties between gaps by feature order.
    """
    space = segmentation.space
    key = quote(segmentation.space.key)
    points = segmentation.points.selectExpr(
        key, "_id", "cluster", "role", point_expr(space.scale.columns)
    )
    distinct_cores = (
        points.filter("role = 'core'")
        .groupBy("_point")
        .agg(*aliased_columns(first=f"min({key})", cluster="min(cluster)"))
    )
    if isinstance(points.schema[space.key].dataType, IntegralType):
        cores = materialize(
            distinct_cores.selectExpr(
                "*", "coalesce(bigint(first), -9223372036854775808L) AS _id"
            )
        )
    else:
        cores = materialize(
            with_row_numbers(materialize(distinct_cores), ["first"], "_id")
        )

    outliers = Sized(
        points.filter(f"cluster = {OUTLIER}").drop("cluster"),
        space.points.totals["n_outliers"],
    )
    knn = nearest(TiledPoints.build(cores), 1, outliers).frame.selectExpr(
        "*", "get(_near, 0).id AS _core"
    )
    paired = lookup_join(
        knn,
        cores.select("_id AS _core", "_point AS _core_point", "cluster"),
        ["_core"],
        "left",
    )
    gap_structs = ", ".join(
        f"struct(-abs({gap}) AS size, {axis} AS axis, {feature!r} AS feature, {gap} AS gap)"
        for axis, feature in enumerate(space.scale.features)
        for gap in [f"_point[{axis}] - _core_point[{axis}]"]
    )
    return paired.selectExpr(
        "*", f"if(_core IS NULL, null, array_min(array({gap_structs}))) AS _widest"
    ).selectExpr(
        key,
        "cluster AS nearest_cluster",
        "sqrt(get(_near, 0).dist2) AS core_distance",
        "_widest.feature AS main_feature",
        "_widest.gap AS gap",
    )


def _compute_centroid_distances(segmentation: Segmentation) -> tuple[DataFrame, Sized]:
    """Return the clustered points with their squared centroid distance (`centre_dist2`), and the centroid table."""
    coordinates = [quote(column) for column in segmentation.space.scale.columns]
    members = segmentation.points.filter(f"cluster != {OUTLIER}")
    mean_exprs = {
        f"_centre{axis}": f"avg({column})" for axis, column in enumerate(coordinates)
    }
    centroids = materialize(
        members.groupBy("cluster").agg(*aliased_columns(**mean_exprs))
    )
    distance_expr = f"{squared_distance(coordinates, list(mean_exprs))} AS centre_dist2"
    return (
        lookup_join(members, centroids, ["cluster"]).selectExpr("*", distance_expr),
        centroids,
    )
