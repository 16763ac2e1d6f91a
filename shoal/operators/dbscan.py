"""Exact DBSCAN (Ester et al. 1996) with deterministic results that do not depend on row order.

* A point's neighbourhood is every point at distance `eps` or less, including itself.
* A point is *core* if its neighbourhood contains at least `min_samples` points.
* Each connected component of neighbouring core points forms a cluster. Clusters are numbered from 0
  by their smallest core key, with nulls first.
* Any other point with a core neighbour is a *border* point and is assigned the lowest cluster ID
  among those neighbours. The rest are *outliers*, with cluster -1.

Only each point's `min_samples` nearest neighbours are collected. They determine whether it is core,
and for a non-core point they cover its entire neighbourhood.
"""

import math
from collections.abc import Sequence

from pyspark.sql import DataFrame

from shoal.errors import DataError
from shoal.functions.sql import OUTLIER, double, aliased_columns, quote
from shoal.operators.cells import cell_columns, cell_keys, link_cells, summarize_cells
from shoal.operators.components import connected_components
from shoal.operators.joins import join_null_safe, lookup_join
from shoal.operators.neighbors import nearest
from shoal.operators.ordering import with_row_numbers
from shoal.operators.scaling import require_numeric, require_unique
from shoal.operators.staging import Sized, checkpoint, materialize
from shoal.operators.tiles import (
    MAX_COORDINATE,
    TiledPoints,
    is_valid_point,
    point_expr,
    with_ids,
)
from shoal.session import task_count

# Include distances equal to eps despite floating-point error. This matters because a radius taken
# from the k-distance curve is exactly the distance between some pair of points.
RADIUS_TOLERANCE = 1 + 1e-10


def dbscan(
    df: DataFrame, key: str, coordinates: Sequence[str], eps: float, min_samples: int
) -> DataFrame:
    """Append `cluster` and `role` (`core`, `border` or `outlier`) to every row."""
    validate_parameters(eps, min_samples)
    points = validate_points(df, key, coordinates)
    labelled = cluster_validated_points(points, key, coordinates, eps, min_samples)
    return labelled.frame.select(*map(quote, df.columns), "cluster", "role")


def extend_clusters(
    clustered: DataFrame,
    additions: DataFrame,
    key: str,
    coordinates: Sequence[str],
    eps: float,
    min_samples: int,
) -> DataFrame:
    """Incrementally add rows to a `dbscan` result; equivalent to running `dbscan` on the combined rows.

    Existing core points remain core and connected, so their neighbours and the edges between them are
    not recomputed. Additions whose key already exists are ignored.
    """
    validate_parameters(eps, min_samples)
    columns = [
        quote(column)
        for column in clustered.columns
        if column not in ("cluster", "role")
    ]
    new_rows = join_null_safe(
        additions, clustered.select(quote(key)), [key], "anti"
    ).select(*columns)
    existing_rows = clustered.selectExpr(
        *columns, "if(role = 'core', cluster, null) AS _settled"
    )
    points = validate_points(
        existing_rows.unionByName(new_rows, allowMissingColumns=True), key, coordinates
    )
    squared_radius_expr = f"if(_settled IS NULL, {_reach2(eps)}, -1D) AS _reach2"
    knn = search_neighbors(
        points.select("*", squared_radius_expr), coordinates, min_samples
    )
    labelled = label_points(with_radius(knn.frame, eps), key, coordinates, min_samples)
    return labelled.frame.select(*columns, "cluster", "role")


def sweep_dbscan_parameters(
    df: DataFrame,
    key: str,
    coordinates: Sequence[str],
    eps_values: Sequence[float],
    min_samples_values: Sequence[int],
) -> DataFrame:
    """Summarise the clustering for every combination of `eps_values` and `min_samples_values`.

    All combinations share one neighbour search and are then clustered in parallel as separate groups.
    """
    param_grid = [
        (eps, min_samples) for eps in eps_values for min_samples in min_samples_values
    ]
    for params in param_grid:
        validate_parameters(*params)
    points = validate_points(
        df.select(*map(quote, [key, *coordinates])), key, coordinates
    )
    knn = search_neighbors(
        points.select("*", f"{_reach2(max(eps_values))} AS _reach2"),
        coordinates,
        max(min_samples_values),
    )
    param_rows = [
        f"{group}L, {double(eps)}, {double(effective_radius(eps))}, {k}"
        for group, (eps, k) in enumerate(param_grid)
    ]
    stack_expr = f"stack({len(param_rows)}, {', '.join(param_rows)}) AS (_group, eps, _radius, min_samples)"
    labelled = label_points(
        knn.frame.selectExpr("* EXCEPT (_group)", stack_expr),
        key,
        coordinates,
        "min_samples",
    )
    count_aggs = aliased_columns(size="count(*)", cores="count_if(role = 'core')")
    clusters = labelled.frame.groupBy("eps", "min_samples", "cluster").agg(*count_aggs)
    return clusters.groupBy("eps", "min_samples").agg(
        *aliased_columns(
            n_clusters=f"count_if(cluster != {OUTLIER})",
            n_core="sum(cores)",
            n_border=f"sum(if(cluster = {OUTLIER}, 0, size - cores))",
            n_outliers=f"sum(if(cluster = {OUTLIER}, size, 0))",
            largest_cluster=f"max(if(cluster = {OUTLIER}, 0, size))",
        )
    )


def validate_parameters(eps: float | None, min_samples: int) -> None:
    """Raise `ValueError` unless `eps` (if given) is positive and finite and `min_samples` is at least 1."""
    if eps is not None and not 0 < eps < math.inf:
        raise ValueError(f"eps must be a finite number above 0, not {eps}")
    if min_samples < 1:
        raise ValueError(f"min_samples must be at least 1, not {min_samples}")


def effective_radius(eps: float) -> float:
    """Return the radius used in distance comparisons: `eps` with a rounding tolerance and an upper limit."""
    return min(eps * RADIUS_TOLERANCE, 1e3 * MAX_COORDINATE)


def with_radius(points: DataFrame, eps: float) -> DataFrame:
    """Append the effective radius as a constant `_radius` column."""
    return points.selectExpr("*", f"{double(effective_radius(eps))} AS _radius")


def validate_points(df: DataFrame, key: str, coordinates: Sequence[str]) -> Sized:
    """Materialize the rows with an `_id`, rejecting duplicate keys and null, non-finite or out-of-range coordinates."""
    require_numeric(df, coordinates)
    points = materialize(
        with_ids(df), unusable=f"count_if(NOT {is_valid_point(coordinates)})"
    )
    if invalid_count := points.totals["unusable"]:
        raise DataError(
            f"{invalid_count} rows have a coordinate that is null, NaN, infinite or beyond {MAX_COORDINATE}"
        )
    require_unique(points.frame, key)
    return points


def search_neighbors(points: Sized, coordinates: Sequence[str], k: int) -> Sized:
    """Append `_near`, the k nearest neighbours within the same `_group`, to rows with a stable `_id`.

    If there is no `_group` column, all rows are assigned to group 0.
    """
    if "_group" in points.frame.columns:
        vectors = points.select("*", point_expr(coordinates, "_group"))
    else:
        vectors = points.select("*", "0L AS _group", point_expr(coordinates))
    knn = nearest(TiledPoints.build(vectors), k)
    return knn.derive(knn.frame.drop("_point", "_reach2"))


def cluster_validated_points(
    points: Sized, key: str, coordinates: Sequence[str], eps: float, min_samples: int
) -> Sized:
    """Run DBSCAN on rows that are already validated and have a stable `_id`."""
    knn = search_neighbors(
        points.select("*", f"{_reach2(eps)} AS _reach2"), coordinates, min_samples
    )
    return label_points(with_radius(knn.frame, eps), key, coordinates, min_samples)


def label_points(
    knn: DataFrame, key: str, coordinates: Sequence[str], min_samples: int | str
) -> Sized:
    """Assign `cluster` and `role` independently per group, dropping `_near`, `_group` and `_radius`.

    `min_samples` is an integer, or the name of a column that is constant within each group.
    """
    output_cols = [
        quote(column)
        for column in knn.columns
        if column not in ("_near", "_group", "_radius", "_settled")
    ]
    if "_settled" not in knn.columns:
        knn = knn.selectExpr("*", "bigint(null) AS _settled")
    axes = {
        f"_x{axis}": f"double({quote(name)})" for axis, name in enumerate(coordinates)
    }
    is_core = f"_settled IS NOT NULL OR (get(_near, {min_samples} - 1).dist2 <= _radius * _radius) IS TRUE"
    points = knn.select("*", *aliased_columns(**axes, _is_core=is_core)).select(
        "*", *aliased_columns(**cell_columns(list(axes)))
    )
    cores = points.filter("_is_core")
    non_cores = points.filter("NOT _is_core")

    clusters = _label_core_cells(cores, key, list(axes))
    cell_key_cols = cell_keys(list(axes))
    if min_samples in (1, 2):
        # One neighbour is enough to make a point core, so there are no border points.
        non_cores = non_cores.selectExpr("*", "bigint(null) AS cluster")
    else:
        non_cores = non_cores.join(
            _assign_border_clusters(non_cores, cores, clusters.frame, cell_key_cols),
            ["_group", "_id"],
            "left",
        )
    cores = lookup_join(cores, clusters, cell_key_cols)
    non_cores = non_cores.selectExpr(
        *output_cols,
        f"coalesce(cluster, {OUTLIER}) AS cluster",
        "if(cluster IS NULL, 'outlier', 'border') AS role",
    )
    labelled = cores.selectExpr(*output_cols, "cluster", "'core' AS role").unionByName(
        non_cores
    )
    return materialize(
        labelled,
        n_clusters="coalesce(max(cluster) + 1, 0)",
        n_outliers=f"count_if(cluster = {OUTLIER})",
    )


def _reach2(eps: float) -> str:
    return double(effective_radius(eps) ** 2)


def _assign_border_clusters(
    non_cores: DataFrame,
    cores: DataFrame,
    clusters: DataFrame,
    cell_key_cols: list[str],
) -> DataFrame:
    """Return the lowest `cluster` among each point's core neighbours.

    Only a few non-core points can surround any one cell, which limits join skew.
    """
    neighbor_ids = "filter(_near, point -> point.dist2 <= _radius * _radius).id"
    return (
        non_cores.selectExpr("_group", "_id", f"explode({neighbor_ids}) AS _core")
        .join(cores.selectExpr(*cell_key_cols, "_id AS _core"), ["_group", "_core"])
        .join(clusters, cell_key_cols)
        .groupBy("_group", "_id")
        .agg(*aliased_columns(cluster="min(cluster)"))
    )


def _label_core_cells(cores: DataFrame, key: str, coordinates: Sequence[str]) -> Sized:
    """Return the `cluster` of every cell that contains a core point."""
    cells = summarize_cells(cores, key, coordinates)
    components = connected_components(link_cells(cells, cores, coordinates))
    members = cells.frame.join(components.frame, "node", "left")
    cell_key_cols = cell_keys(coordinates)
    members = checkpoint(
        members.selectExpr(
            *cell_key_cols, "first_key", "coalesce(component, node) AS component"
        )
    )
    clusters = cells.derive(
        members.groupBy("_group", "component").agg(
            *aliased_columns(first_key="min(first_key)")
        )
    )
    if task_count(cores.sparkSession, clusters.rows) > 1:
        # The cell count is only an upper bound; the exact cluster count usually avoids a distributed sort.
        clusters = materialize(clusters.frame)
    cluster_ids = with_row_numbers(
        clusters, ["first_key"], "cluster", ["_group"]
    ).select("component", "cluster")
    return cells.derive(
        lookup_join(members, clusters.derive(cluster_ids), ["component"]).select(
            *cell_key_cols, "cluster"
        )
    )
