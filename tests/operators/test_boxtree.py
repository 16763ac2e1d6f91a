import numpy as np
from hypothesis import given, settings
from hypothesis import strategies as st
from hypothesis.extra.numpy import arrays

from shoal.operators.boxtree import BoxTree, kd_order
from shoal.operators.components import merge_labels
from shoal.operators.tiles import TilePartitioner
from tests.support import brute_force

coordinates = st.integers(-3, 3).map(float) | st.floats(-1e6, 1e6, width=32)
point_sets = arrays(
    float, st.tuples(st.integers(1, 150), st.integers(1, 4)), elements=coordinates
)


@given(point_sets, st.integers(1, 7))
@settings(deadline=None)
def test_knn_search_matches_brute_force(points, k):
    tree, num_points = BoxTree(points.T), len(points)
    cost = tree.gap2(points.T)
    query_indices, squared_distances, neighbor_indices = tree.cheapest(
        cost, tree.cost_bound(num_points, cost, k), k, np.arange(num_points)
    )
    distance_matrix = brute_force.distances(points, points)
    np.testing.assert_array_equal(
        np.sqrt(squared_distances).reshape(num_points, -1),
        np.sort(distance_matrix, axis=1)[:, :k],
    )
    np.testing.assert_array_equal(
        np.sqrt(squared_distances), distance_matrix[query_indices, neighbor_indices]
    )


def test_search_on_discrete_planes_evaluates_few_pairs():
    points = np.random.default_rng(0).normal(size=(3, 20_000))
    points[0] = points[0].round()
    tree, evaluation_counts = BoxTree(points), []

    def spy_cost(level, query, node):
        evaluation_counts.append(len(query))
        return tree.gap2(points)(level, query, node)

    tree.cheapest(spy_cost, tree.cost_bound(20_000, spy_cost, 5), 5, np.arange(20_000))
    assert sum(evaluation_counts) / 20_000 < 400


@given(point_sets)
def test_kd_order_is_a_permutation(points):
    assert sorted(kd_order(points.T)) == list(range(len(points)))


def test_tiles_stay_balanced_when_a_third_of_points_are_duplicates():
    rng = np.random.default_rng(0)
    points = np.vstack([rng.standard_cauchy((3, 90_000)), rng.random(90_000)])
    points[:3, :30_000] = 0
    tile_sizes = np.bincount(TilePartitioner(points[:, ::45], 30).locate(points))
    assert tile_sizes.max() < 2 * 90_000 / 30


def test_merge_labels_propagates_along_shuffled_chain():
    chain = np.random.default_rng(0).permutation(np.arange(1, 5000))
    assert (
        merge_labels(np.arange(5000), chain[:-1], chain[1:]).tolist()
        == [0] + [1] * 4999
    )
