import numpy as np
import pytest

from shoal.errors import DataError
from shoal.operators.components import merge_labels
from shoal.operators.hierarchy import variable_density_clusters
from shoal.operators.outlier_factor import local_outlier_factor
from shoal.operators.segmentation import FeatureSpace
from shoal.operators.spanning_tree import density_spanning_tree
from shoal.session import MIN_TASK_ROWS
from tests.support import brute_force
from tests.support.tables import (
    generate_edge_case_points,
    to_sorted_table,
    to_matrix,
    create_points_df,
)


def make_feature_space(spark, points):
    df, feature_cols = create_points_df(spark, points)
    return FeatureSpace.of(df, "id", feature_cols)


def test_spanning_tree_across_tiles(spark, spread_out):
    points = generate_edge_case_points(0)
    actual = to_sorted_table(
        density_spanning_tree(make_feature_space(spark, points), 4), "step"
    )
    keys_a = actual["key_a"].to_numpy()
    keys_b = actual["key_b"].to_numpy()
    weights = brute_force.mutual_reachability_distances(brute_force.z_scores(points), 4)
    assert not merge_labels(np.arange(len(points)), keys_a, keys_b).any()
    np.testing.assert_allclose(actual["weight"], weights[keys_a, keys_b], atol=1e-12)
    np.testing.assert_allclose(
        actual["weight"],
        [edge[0] for edge in brute_force.spanning_tree(weights)],
        atol=1e-12,
    )


def test_variable_density_clusters_match_hdbscan_across_bands(spark, settings):
    settings({MIN_TASK_ROWS: 80})
    points = generate_edge_case_points(1, dimensions=2)
    actual = to_sorted_table(
        variable_density_clusters(make_feature_space(spark, points), 5, 5), "id"
    )["cluster"].to_pylist()
    assert actual == brute_force.hdbscan(brute_force.z_scores(points), 5, 5).tolist()
    assert max(actual) >= 3


def test_equal_weight_edges_are_cut_simultaneously(spark):
    points = np.random.default_rng(3).integers(0, 22, (250, 2)).astype(float)
    actual = to_sorted_table(
        variable_density_clusters(make_feature_space(spark, points), 2, 4), "id"
    )["cluster"].to_pylist()
    assert actual == brute_force.hdbscan(brute_force.z_scores(points), 2, 4).tolist()


def test_root_cluster_is_never_selected(spark):
    assert {
        row.cluster
        for row in variable_density_clusters(
            make_feature_space(spark, [3] * 7), 5, 5
        ).collect()
    } == {-1}


def test_outlier_factor_handles_ties_and_duplicates(spark, spread_out):
    points = generate_edge_case_points(2)
    actual = to_sorted_table(
        local_outlier_factor(make_feature_space(spark, points), 5), "id"
    )
    expected_values = brute_force.local_outlier_factors(brute_force.z_scores(points), 5)
    np.testing.assert_allclose(
        to_matrix(actual, ["k_distance", "outlier_factor"]).T,
        expected_values,
        atol=1e-9,
    )


def test_outlier_factor_rejects_too_few_rows(spark):
    with pytest.raises(DataError, match="At least 6"):
        local_outlier_factor(make_feature_space(spark, range(5)), 5)
