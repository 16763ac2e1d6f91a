import numpy as np
import pytest

from shoal.operators.neighbors import lowest_within, nearest, sum_within
from shoal.operators.staging import materialize
from shoal.operators.tiles import TiledPoints, point_expr
from tests.support import brute_force
from tests.support.tables import (
    generate_edge_case_points,
    to_sorted_table,
    create_points_df,
)

pytestmark = pytest.mark.usefixtures("spread_out")


def make_point_table(spark, points, group_col=None, **extra_cols):
    df, feature_cols = create_points_df(spark, points, **extra_cols)
    return materialize(
        df.selectExpr("id AS _id", point_expr(feature_cols, group_col), *extra_cols)
    )


def collect_distances(result):
    return [
        [np.sqrt(point["dist2"]) for point in neighbors]
        for neighbors in to_sorted_table(result.frame, "_id")["_near"].to_pylist()
    ]


def test_nearest_neighbors_across_many_tiles(spark):
    points = generate_edge_case_points(1, count=450)
    index = TiledPoints.build(make_point_table(spark, points))
    assert index.tiles >= 8
    assert index.points.frame.groupBy("_tile").count().filter("count > 90").isEmpty()
    np.testing.assert_array_equal(
        collect_distances(nearest(index, 5)), brute_force.nearest_distances(points, 5)
    )


def test_neighbors_are_restricted_to_same_group(spark):
    points = generate_edge_case_points(2)
    groups = np.random.default_rng(0).geometric(0.4, 300) * 2**40
    actual = collect_distances(
        nearest(TiledPoints.build(make_point_table(spark, points, "g", g=groups)), 4)
    )
    for point, group, distances in zip(points, groups, actual, strict=True):
        assert (
            distances
            == sorted(brute_force.distances(point[None], points[groups == group])[0])[
                :4
            ]
        )


def test_handles_skewed_distant_queries_and_breaks_ties_by_lowest_id(spark):
    targets = np.array([(x, y) for x in range(12) for y in range(12)], dtype=float)
    queries = np.vstack([np.tile([100.0, 0.5], (200, 1)), targets[::3] + 0.5])
    actual = nearest(
        TiledPoints.build(make_point_table(spark, targets)),
        1,
        make_point_table(spark, queries),
    )
    nearest_ids = [
        neighbors[0]["id"]
        for neighbors in to_sorted_table(actual.frame, "_id")["_near"].to_pylist()
    ]
    assert (
        nearest_ids == brute_force.distances(queries, targets).argmin(axis=1).tolist()
    )


def test_returns_all_neighbors_within_per_query_radius(spark):
    points = np.unique(generate_edge_case_points(3), axis=0)
    radii = np.random.default_rng(0).uniform(0, 0.4, len(points))
    actual = collect_distances(
        nearest(
            TiledPoints.build(make_point_table(spark, points, _reach2=radii**2)), None
        )
    )
    distance_matrix = brute_force.distances(points, points)
    assert actual == [
        sorted(row[row <= radius])
        for row, radius in zip(distance_matrix, radii, strict=True)
    ]


def test_sum_and_min_within_radius(spark):
    points = generate_edge_case_points(4)
    queries = generate_edge_case_points(4) + 0.2
    values = np.random.default_rng(0).integers(1, 9, 300)
    index = TiledPoints.build(make_point_table(spark, points, _value=values))
    totals = to_sorted_table(sum_within(index, 0.6).frame, "_id")["_total"]
    np.testing.assert_array_equal(
        totals, (brute_force.distances(points, points) <= 0.6) @ values
    )
    min_values = to_sorted_table(
        lowest_within(index, 0.3, make_point_table(spark, queries)).frame, "_id"
    )["_lowest"]
    np.testing.assert_array_equal(
        min_values.fill_null(-1),
        brute_force.lowest_within(queries, points, values, 0.3),
    )


def test_handles_empty_index_or_queries(spark):
    point_table = make_point_table(spark, generate_edge_case_points(5, count=90))
    empty_table = materialize(point_table.frame.filter("false"))
    assert (
        collect_distances(nearest(TiledPoints.build(empty_table), 2, point_table))
        == [[]] * 90
    )
    assert (
        collect_distances(nearest(TiledPoints.build(point_table), 2, empty_table)) == []
    )
