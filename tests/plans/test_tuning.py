import numpy as np
import pyarrow as pa
import pytest

from shoal.plans import plain_sql, tuning
from tests.support import brute_force
from tests.support.tables import assert_result_equal, to_sorted_table, write_tables


@pytest.fixture(scope="module")
def curve(expected):
    return np.sort(brute_force.nearest_distances(expected.products.points, 5)[:, -1])


@pytest.mark.parametrize(
    ("job", "statement"),
    [
        (tuning.prepared_products, plain_sql.PREPARED_PRODUCTS_SQL),
        (tuning.standardized_products, plain_sql.STANDARDIZED_PRODUCTS_SQL),
        (tuning.robustly_scaled_products, plain_sql.ROBUSTLY_SCALED_PRODUCTS_SQL),
        (tuning.product_neighbor_distances, plain_sql.PRODUCT_NEIGHBOR_DISTANCES_SQL),
        (tuning.product_distance_curve, plain_sql.PRODUCT_DISTANCE_CURVE_SQL),
        (tuning.feature_diagnostics, plain_sql.FEATURE_DIAGNOSTICS_SQL),
    ],
    ids=lambda value: getattr(value, "__name__", "sql"),
)
def test_job_matches_sql(spark, folder, expected, job, statement):
    assert_result_equal(job(spark, folder), expected.sql(statement))


def test_knee_matches_brute_force(spark, folder, curve):
    position = brute_force.knee_position(curve)
    assert_result_equal(
        tuning.product_knee(spark, folder),
        pa.table({"position": [position], "k_distance": [curve[position]]}),
    )


def test_estimates_eps_for_each_flow(spark, folder, expected):
    flows = {
        ("products", 5): expected.products,
        ("suppliers", 2): expected.suppliers,
        ("countries", 3): expected.countries,
    }
    expected_rows = [
        (*flow, len(reference.labels), reference.eps, reference.method)
        for flow, reference in flows.items()
    ]
    assert_result_equal(tuning.estimate_eps(spark, folder), expected_rows)


def test_sampled_eps_is_near_knee_of_full_curve(spark, folder, curve):
    actual = tuning.estimate_eps_sampled(
        spark, folder, sample_rows=len(curve) // 2
    ).first()
    assert actual.n_entities == len(curve) and 0.4 < actual.n_sampled / len(curve) < 0.6
    assert actual.method == "knee" and np.abs(curve - actual.eps).min() < 1e-9
    assert (curve <= actual.eps).mean() == pytest.approx(
        brute_force.knee_position(curve) / len(curve), abs=0.05
    )


def test_core_radii_approximate_k_distance_percentiles(spark, folder, curve):
    actual = tuning.estimate_core_radii(spark, folder).collect()
    assert [(row.percent, row.n_entities) for row in actual] == [
        (percent, len(curve)) for percent in (50, 75, 90, 95)
    ]
    for row in actual:
        low, high = np.percentile(curve, [row.percent - 2, row.percent + 2])
        assert low - 1e-9 <= row.eps <= high + 1e-9


def test_sampled_radii_have_bounded_rank_error_when_density_correlates_with_id(
    spark, tmp_path
):
    prices = np.cumsum(np.arange(1.0, 24_001))
    source = write_tables(
        tmp_path,
        products=[(product_id,) for product_id in range(len(prices))],
        order_headers=[(0, "A")],
        order_details=[
            (0, product_id, price, 1) for product_id, price in enumerate(prices)
        ],
    )
    windows = np.lib.stride_tricks.sliding_window_view(
        np.pad(prices, 4, constant_values=np.inf), 9
    )
    k_distances = (
        np.sort(np.abs(windows - prices[:, None]), axis=1)[:, 4] / prices.std()
    )
    actual = tuning.estimate_core_radii(spark, source, sample_rows=8000).collect()
    rank_errors = [
        abs(100 * (k_distances <= row.eps).mean() - row.percent) for row in actual
    ]
    assert 0.02 < max(rank_errors) <= 2


def test_clustering_with_fixed_eps_matches_brute_force(spark, folder, expected):
    labels, roles = brute_force.dbscan(expected.products.points, 0.05, 5)
    expected_table = pa.table(
        {
            "product_id": expected.products.entities["product_id"],
            "cluster": labels,
            "role": roles,
        }
    )
    assert_result_equal(tuning.cluster_products(spark, folder), expected_table)


def test_approximate_clusters_are_bounded_by_exact_clusterings(spark, folder, expected):
    points = expected.products.points
    actual = to_sorted_table(
        tuning.cluster_products_approx(spark, folder), "product_id"
    )
    actual = actual["cluster"].to_numpy()
    (lower_labels, lower_roles), (upper_labels, upper_roles) = (
        brute_force.dbscan(points, eps, 5) for eps in (0.1, 0.11)
    )
    assert (actual[lower_labels >= 0] >= 0).all() and (
        actual[upper_labels < 0] == -1
    ).all()
    assert set(actual) - {-1} == set(range(actual.max() + 1))
    is_core = lower_roles == "core"
    for finer, coarser in ((lower_labels, actual), (actual, upper_labels)):
        assert len(set(zip(finer[is_core], coarser[is_core], strict=True))) == len(
            set(finer[is_core])
        )
    for cluster in range(actual.max() + 1):
        members = points[actual == cluster]
        nearby_labels = upper_labels[
            (brute_force.distances(members[:1], points)[0] <= 0.11)
            & (upper_roles == "core")
        ]
        candidate_cores = (
            points[(upper_labels == label) & (upper_roles == "core")]
            for label in set(nearby_labels)
        )
        assert any(
            brute_force.nearest_distances(cores, 1, members).max() <= 0.11
            for cores in candidate_cores
        )


def test_neighbor_counts_are_bounded_by_exact_counts(spark, folder, expected):
    actual = to_sorted_table(
        tuning.product_neighbor_counts(spark, folder), "product_id"
    )["n_neighbors"].to_numpy()
    low, high = (
        brute_force.count_within(expected.products.points, radius)
        for radius in (0.09, 0.11)
    )
    assert ((low <= actual) & (actual <= high)).all()


def test_parameter_sweep_matches_brute_force(spark, folder, expected):
    expected_rows = []
    for eps in (0.05, 0.1, 0.25, 0.75):
        for min_samples in (2, 3, 5):
            labels, roles = brute_force.dbscan(
                expected.suppliers.points, eps, min_samples
            )
            sizes = np.bincount(labels[labels >= 0])
            role_counts = map(roles.tolist().count, ("core", "border", "outlier"))
            expected_rows.append(
                (eps, min_samples, len(sizes), *role_counts, sizes.max(initial=0))
            )
    assert_result_equal(tuning.supplier_parameter_sweep(spark, folder), expected_rows)
