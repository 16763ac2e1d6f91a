import numpy as np
import pytest

from shoal.errors import DataError, SchemaError
from shoal.operators.dbscan import dbscan, extend_clusters
from tests.support import brute_force
from tests.support.tables import (
    assert_result_equal,
    generate_edge_case_points,
    to_sorted_table,
    create_points_df,
)

TWO_GROUPS = [0, 1, 2, 10, 11, 12, 50]
CASES = {
    "radius is inclusive and a point counts itself": (
        TWO_GROUPS,
        1,
        3,
        [0, 0, 0, 1, 1, 1, -1],
    ),
    "only outliers": (TWO_GROUPS, 0.5, 2, [-1] * 7),
    "only core points": (TWO_GROUPS, 1, 1, [0, 0, 0, 1, 1, 1, 2]),
    "border takes the lowest cluster": (
        [10, 11, 12, 13, -3, -2, -1, 1, 5],
        5,
        4,
        [0, 0, 0, 0, 1, 1, 1, 1, 0],
    ),
    "numbers follow the smallest core key": (
        [0, 10, 11, 12, 1, 2],
        1,
        3,
        [1, 0, 0, 0, 1, 1],
    ),
    "copies count separately": ([5, 5, 5, 9], 0.5, 3, [0, 0, 0, -1]),
    "distance is Euclidean": ([(0, 0), (3, 4), (-3, -4), (5, -5)], 5, 3, [0, 0, 0, -1]),
    "rounding does not break a long chain": (np.arange(1000) * 0.1, 0.1, 2, [0] * 1000),
}


def run_dbscan(spark, points, eps, min_samples):
    df, feature_cols = create_points_df(spark, points)
    return to_sorted_table(dbscan(df, "id", feature_cols, eps, min_samples), "id")


@pytest.mark.parametrize(
    ("points", "eps", "min_samples", "labels"), CASES.values(), ids=CASES
)
def test_assigns_expected_cluster_labels(spark, points, eps, min_samples, labels):
    assert run_dbscan(spark, points, eps, min_samples)["cluster"].to_pylist() == labels


@pytest.mark.parametrize(
    ("dimensions", "eps", "min_samples"), [(2, 0.12, 4), (4, 0.5, 5), (6, 0.75, 3)]
)
def test_distributed_dbscan_matches_brute_force(
    spark, spread_out, dimensions, eps, min_samples
):
    points = generate_edge_case_points(dimensions, 450, dimensions)
    actual, (labels, roles) = run_dbscan(
        spark, points, eps, min_samples
    ), brute_force.dbscan(points, eps, min_samples)
    assert (actual["cluster"].to_pylist(), actual["role"].to_pylist()) == (
        labels.tolist(),
        roles.tolist(),
    )


@pytest.mark.parametrize(("bulge", "clusters"), [(0.004, 2), (0.006, 1)])
def test_detects_connectivity_through_non_extreme_points(spark, bulge, clusters):
    tangent = np.array([1, -1]) / np.sqrt(2)
    normal = np.array([1, 1]) / np.sqrt(2)
    first_group = [-0.2 * tangent, bulge * normal, 0.2 * tangent]
    points = [*first_group, *(1.01 * normal - point for point in first_group)]
    assert len(set(run_dbscan(spark, points, 1, 2)["cluster"].to_pylist())) == clusters


def test_null_key_sorts_first_and_extra_columns_are_preserved(spark):
    rows = [
        ("b", "one", 0),
        ("é", "two", 1),
        (None, "three", 9),
        ("z", None, 10),
        ("B", "", 20),
        ("c", "six", 21),
    ]
    actual = dbscan(
        spark.createDataFrame(rows, "`the key` string, note string, `a.b` int"),
        "the key",
        ["a.b"],
        1,
        2,
    )
    assert_result_equal(
        actual,
        [
            (*row, cluster, "core")
            for row, cluster in zip(rows, [2, 2, 0, 0, 1, 1], strict=True)
        ],
    )


def test_empty_input_returns_no_rows(spark):
    assert dbscan(
        spark.createDataFrame([], "id long, x double"), "id", ["x"], 1, 2
    ).isEmpty()


def test_extend_clusters_matches_full_recompute(spark, spread_out):
    points = np.random.default_rng(0).uniform(0, 1, (300, 2))
    df, feature_cols = create_points_df(spark, points)
    existing_df = dbscan(df.filter("id >= 100"), "id", feature_cols, 0.06, 4)
    actual = to_sorted_table(
        extend_clusters(
            existing_df, df.filter("id < 150"), "id", feature_cols, 0.06, 4
        ),
        "id",
    )
    labels, roles = brute_force.dbscan(points, 0.06, 4)
    assert (actual["cluster"].to_pylist(), actual["role"].to_pylist()) == (
        labels.tolist(),
        roles.tolist(),
    )


@pytest.mark.parametrize(
    ("rows", "arguments", "error", "message"),
    [
        ([(1, 0.0)], (["x"], 0, 2), ValueError, "eps"),
        ([(1, 0.0)], (["x"], float("nan"), 2), ValueError, "eps"),
        ([(1, 0.0)], (["x"], 1, 0), ValueError, "min_samples"),
        ([(1, 0.0)], (["y"], 1, 2), SchemaError, "y is missing"),
        ([(1, 0.0), (1, 2.0)], (["x"], 1, 2), DataError, "repeated"),
        (
            [(1, None), (2, float("nan")), (3, float("-inf"))],
            (["x"], 1, 2),
            DataError,
            "3 rows",
        ),
    ],
)
def test_rejects_invalid_input(spark, rows, arguments, error, message):
    with pytest.raises(error, match=message):
        dbscan(spark.createDataFrame(rows, "id long, x double"), "id", *arguments)
