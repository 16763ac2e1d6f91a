from collections import Counter

import numpy as np
import pytest

from shoal.features.products import PRODUCT_FEATURES
from shoal.plans import models
from shoal.sources.store import Store
from tests.support import brute_force
from tests.support.expected import ORDER_FEATURES_SQL
from tests.support.tables import (
    assert_result_equal,
    to_sorted_table,
    to_matrix,
    write_tables,
)


def kmeans_cost(points, k, seed):
    rng = np.random.default_rng(seed)
    centroids = points[[rng.integers(len(points))]]
    while len(centroids) < k:
        weights = brute_force.distances(points, centroids).min(axis=1) ** 2
        centroids = np.vstack(
            [centroids, rng.choice(points, p=weights / weights.sum())]
        )
    for _ in range(30):
        labels = brute_force.distances(points, centroids).argmin(axis=1)
        centroids = np.array(
            [points[labels == segment].mean(axis=0) for segment in set(labels)]
        )
    return (brute_force.distances(points, centroids).min(axis=1) ** 2).sum()


def test_kmeans_converges_and_assigns_nearest_centroid(
    spark, folder, expected, tmp_path
):
    points = expected.products.points
    actual = to_sorted_table(
        models.kmeans_product_segments(spark, folder, str(tmp_path)), "product_id"
    )
    segments = actual["segment"].to_numpy()
    store = Store(spark, tmp_path)
    centroids = np.array(
        to_sorted_table(store.read("centres"), "segment")["center"].to_pylist()
    )
    assert list(dict.fromkeys(segments)) == list(range(8))
    np.testing.assert_array_equal(actual["center"].to_pylist(), centroids[segments])
    np.testing.assert_allclose(
        actual["distance"],
        np.linalg.norm(points - centroids[segments], axis=1),
        atol=1e-9,
    )
    np.testing.assert_allclose(
        actual["distance"],
        brute_force.distances(points, centroids).min(axis=1),
        atol=1e-9,
    )
    assert all(
        np.linalg.norm(points[segments == i].mean(axis=0) - centroids[i]) <= 0.01
        for i in range(8)
    )
    assert (actual["distance"].to_numpy() ** 2).sum() <= 1.4 * min(
        kmeans_cost(points, 8, seed) for seed in range(10)
    )
    np.testing.assert_allclose(
        store.details["scale"]["means"], expected.products.values.mean(axis=0)
    )


def test_principal_components_match_numpy_svd(spark, folder, expected, tmp_path):
    points = expected.products.points
    actual = to_sorted_table(
        models.product_principal_components(spark, folder, str(tmp_path)), "product_id"
    )
    _, singular_values, components = np.linalg.svd(points, full_matrices=False)
    components = np.array(
        [row * np.sign(row[np.abs(row) > 0.1][0]) for row in components[:2]]
    )
    np.testing.assert_allclose(
        to_matrix(actual, ["pc1", "pc2"]), points @ components.T, atol=1e-7
    )
    np.testing.assert_allclose(
        actual["explained_share"],
        (singular_values[:2] ** 2).sum() / (singular_values**2).sum(),
    )
    stored = to_sorted_table(Store(spark, tmp_path).read("directions"), "component")
    np.testing.assert_allclose(
        stored["eigenvalue"], singular_values[:2] ** 2 / len(points)
    )


def test_every_clustered_product_matches_exactly_one_rule(spark, folder, expected):
    is_clustered = expected.products.labels >= 0
    values = expected.products.values[is_clustered]
    labels = expected.products.labels[is_clustered]
    rules = to_sorted_table(models.segment_rules(spark, folder), "rule_id").to_pylist()
    match_counts = np.zeros(len(labels))
    assert [rule["rule_id"] for rule in rules] == list(
        range(1, len(rules) + 1)
    ) and len(rules) <= 32
    for rule in rules:
        low, high = (
            np.array([rule[f"{name}_{side}"] for name in PRODUCT_FEATURES], float)
            for side in ("low", "high")
        )
        mask = ~((values <= low) | (values > high)).any(axis=1)
        counts = np.bincount(labels[mask])
        assert (rule["cluster"], rule["n_products"], rule["n_correct"]) == (
            counts.argmax(),
            mask.sum(),
            counts.max(),
        )
        match_counts += mask
    assert (match_counts == 1).all() and sum(
        rule["n_correct"] for rule in rules
    ) >= 0.95 * len(labels)


def test_catalog_model_beats_majority_class_baseline(spark, folder, expected, tmp_path):
    actual = to_sorted_table(
        models.predict_segment_from_catalog(spark, folder, str(tmp_path)), "product_id"
    ).to_pandas()
    is_score_only = (expected.products.labels == -1) | (
        expected.products.entities["order_count"].to_numpy() == 0
    )
    assert actual.cluster.tolist() == expected.products.labels.tolist()
    assert (
        actual.role
        == np.where(
            is_score_only, "score", np.where(actual.product_id % 5, "train", "test")
        )
    ).all()
    train = actual[actual.role == "train"]
    test = actual[actual.role == "test"]
    assert set(actual.predicted_cluster) <= set(train.cluster)
    error_rate = (test.predicted_cluster != test.cluster).mean()
    baseline_error_rate = (
        test.cluster != Counter(train.cluster).most_common(1)[0][0]
    ).mean()
    assert error_rate <= baseline_error_rate / 3
    details = Store(spark, tmp_path).details
    assert (
        details["test_accuracy"],
        details["commonest_label_accuracy"],
    ) == pytest.approx((1 - error_rate, 1 - baseline_error_rate))


def write_product_families(folder, sizes):
    """Write product families that differ in price and supplier, plus three extreme outliers, with one sale each."""
    products = [
        (family, 100 * family + 0.01 * i)
        for family, size in enumerate(sizes, 1)
        for i in range(size)
    ]
    products += [(0, 100 * len(sizes) + 500 * step) for step in (1, 2, 3)]
    return write_tables(
        folder,
        products=[
            (product_id, "", supplier_id, price, 1)
            for product_id, (supplier_id, price) in enumerate(products)
        ],
        order_headers=[(0, "A")],
        order_details=[
            (0, product_id, price, 1) for product_id, (_, price) in enumerate(products)
        ],
    )


def test_catalog_model_predicts_hundreds_of_segments(spark, tmp_path):
    actual = models.predict_segment_from_catalog(
        spark, write_product_families(tmp_path, [10] * 300)
    ).toPandas()
    test = actual[actual.role == "test"]
    assert (
        len(test) == 600
        and test.cluster.nunique() == 300
        and (test.predicted_cluster == test.cluster).mean() > 0.99
    )


def test_rules_separate_twenty_imbalanced_clusters(spark, tmp_path):
    rules = models.segment_rules(
        spark, write_product_families(tmp_path, range(40, 20, -1))
    ).toPandas()
    assert len(rules) == 20 and rules.n_correct.sum() == rules.n_products.sum() == 610


def test_isolated_orders_have_high_outlier_scores(spark, folder, expected):
    actual = to_sorted_table(models.order_outlier_scores(spark, folder), "order_id")
    assert_result_equal(
        actual.drop_columns("outlier_score"),
        expected.sql(ORDER_FEATURES_SQL.format(lines="order_details")),
    )
    scores = actual["outlier_score"].to_numpy()
    points = brute_force.z_scores(
        to_matrix(actual, ["amount", "units", "product_count"])
    )
    most_isolated_idx = np.argsort(brute_force.nearest_distances(points, 3)[:, -1])[
        -20:
    ]
    assert ((scores > 0) & (scores < 1)).all() and np.median(scores) < 0.5
    assert np.median(scores[most_isolated_idx]) > np.quantile(scores, 0.98)
