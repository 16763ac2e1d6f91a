import numpy as np
import pyarrow as pa
import pytest

from shoal.errors import DataError
from shoal.features.products import (
    PRODUCT_FEATURES,
    features_from_summaries,
    monthly_summaries,
)
from shoal.plans import plain_sql, products
from shoal.sources.store import Store
from tests.support import brute_force
from tests.support.expected import ClusteringResult, cluster_by_group
from tests.support.tables import (
    SAMPLE_TABLES,
    assert_result_equal,
    to_sorted_table,
    to_matrix,
    write_tables,
)

NICHE_SQL = "SELECT product_id, product_name, avg_price, order_count FROM labels WHERE cluster = -1"


def expected_chart_points(expected):
    reference = expected.products
    points = reference.table.append_column("x", [reference.points[:, 0]]).append_column(
        "y", [reference.points[:, 1]]
    )
    legend_exprs = "if(cluster = -1, 'Outliers', 'Cluster ' || cluster) AS label, cluster = -1 AS is_outlier"
    return expected.sql(
        f"SELECT product_id, x, y, cluster, {legend_exprs} FROM points", points=points
    )


def assert_true_neighbors(neighbors_df, ids, points):
    """Assert that each product has five distinct neighbors, excluding itself, with correct distances.

    Return the reported distances and the exact nearest-neighbor distances.
    """
    actual = to_sorted_table(neighbors_df, "product_id", "rank")
    src_idx, dst_idx = (
        np.searchsorted(ids, actual[column].to_numpy())
        for column in ("product_id", "similar_id")
    )
    assert src_idx.tolist() == np.arange(len(ids)).repeat(5).tolist()
    assert actual["rank"].to_pylist() == [1, 2, 3, 4, 5] * len(ids)
    assert ids[dst_idx].tolist() == actual["similar_id"].to_pylist()
    assert (src_idx != dst_idx).all() and len(
        set(zip(src_idx, dst_idx, strict=True))
    ) == len(src_idx)
    np.testing.assert_allclose(
        actual["distance"],
        np.linalg.norm(points[src_idx] - points[dst_idx], axis=1),
        atol=1e-9,
    )
    return (
        actual["distance"].to_numpy().reshape(-1, 5),
        brute_force.nearest_distances(points, 6)[:, 1:],
    )


def test_product_features_match_sql(spark, folder, expected):
    assert_result_equal(
        products.product_features(spark, folder),
        expected.sql(plain_sql.PRODUCT_FEATURES_SQL),
    )


def test_segmentation_publishes_labels_reports_and_metadata(
    spark, folder, expected, tmp_path
):
    reference = expected.products
    assert_result_equal(
        products.segment_products(spark, folder, str(tmp_path)), reference.table
    )
    store = Store(spark, tmp_path)
    assert store.tables == ["labels", "outliers", "points", "profile"]
    assert_result_equal(
        store.read("outliers"), expected.sql(NICHE_SQL, labels=reference.table)
    )
    assert_result_equal(store.read("points"), expected_chart_points(expected))
    assert store.details == {
        "n_entities": len(reference.labels),
        "n_clusters": reference.labels.max() + 1,
        "n_outliers": (reference.labels == -1).sum(),
        "min_samples": 5,
        "eps": pytest.approx(reference.eps),
        "method": "knee",
    }


def test_too_few_products_fail_and_publish_nothing(spark, tmp_path):
    with pytest.raises(DataError, match="At least 5 rows"):
        products.segment_products(
            spark, write_tables(tmp_path, **SAMPLE_TABLES), str(tmp_path / "output")
        )
    assert not (tmp_path / "output").exists()


def test_segments_warehouse_parts(spark, folder, expected):
    features = expected.sql(f"""
        WITH products AS (SELECT p_partkey AS product_id, p_name AS product_name FROM part),
        order_headers AS (SELECT o_orderkey AS order_id, o_custkey AS customer_id FROM orders),
        order_details AS ({plain_sql.WAREHOUSE_ORDER_LINES_SQL})
        {plain_sql.PRODUCT_FEATURES_SQL}""")
    assert_result_equal(
        products.segment_parts(spark, folder),
        ClusteringResult.of(features, "product_id", 4, 5).table,
    )


def test_each_category_is_segmented_independently(spark, folder, expected):
    features_with_category = expected.sql(
        """SELECT category_id, category_name, f.*
        FROM f JOIN products USING (product_id) LEFT JOIN categories USING (category_id)""",
        f=expected.products.entities,
    )
    expected_table = cluster_by_group(
        features_with_category, "category_id", "product_id", 4, 5
    )
    columns = ["product_id", "category_id", "category_name", "eps", "cluster"]
    assert_result_equal(
        products.segment_products_by_category(spark, folder),
        expected_table.select(columns),
    )


def test_profile_reports_cluster_sizes_and_rounded_means(spark, folder, expected):
    actual = to_sorted_table(products.product_profile(spark, folder), "cluster")
    groups = expected.products.table.to_pandas().groupby("cluster")
    assert actual["size"].to_pylist() == groups.size().tolist()
    means = to_matrix(actual, PRODUCT_FEATURES)
    np.testing.assert_allclose(
        means, groups[list(PRODUCT_FEATURES)].mean(), atol=0.005 + 1e-9, rtol=0
    )
    np.testing.assert_array_equal(means, means.round(2))


def test_niche_products_returns_outliers(spark, folder, expected):
    assert_result_equal(
        products.niche_products(spark, folder),
        expected.sql(NICHE_SQL, labels=expected.products.table),
    )


def test_chart_bins_match_sql(spark, folder, expected):
    bin_exprs = "floor(x / 0.05)::BIGINT AS bin_x, floor(y / 0.05)::BIGINT AS bin_y"
    expected_table = expected.sql(
        f"SELECT cluster, {bin_exprs}, count(*) AS n_products FROM chart GROUP BY ALL",
        chart=expected_chart_points(expected),
    )
    assert_result_equal(products.product_point_bins(spark, folder), expected_table)


def test_segment_quality_metrics_match_brute_force(spark, folder, expected):
    reference = expected.products
    clusters = [
        reference.points[reference.labels == cluster]
        for cluster in range(reference.labels.max() + 1)
    ]
    centroids = np.array([members.mean(axis=0) for members in clusters])
    expected_rows = []
    for i, members in enumerate(clusters):
        mean_sq_dists = [
            brute_force.per_query(members, others, lambda d: (d**2).mean(axis=1))
            for others in clusters
        ]
        intra_dist = mean_sq_dists.pop(i) * len(members) / max(len(members) - 1, 1)
        inter_dist = np.min(mean_sq_dists, axis=0)
        silhouette = (
            ((inter_dist - intra_dist) / np.maximum(intra_dist, inter_dist)).mean()
            if len(members) > 1
            else 0
        )
        radius = np.sqrt(((members - centroids[i]) ** 2).sum(axis=1).mean())
        expected_rows.append(
            (
                i,
                len(members),
                radius,
                brute_force.nearest_distances(centroids, 2)[i, 1],
                silhouette,
            )
        )
    assert_result_equal(products.product_segment_quality(spark, folder), expected_rows)


def test_typical_products_are_nearest_to_centroid(spark, folder, expected):
    reference = expected.products
    actual = to_sorted_table(
        products.typical_products(spark, folder), "cluster", "rank"
    ).to_pandas()
    assert set(actual.cluster) == set(reference.labels) - {-1}
    for cluster, group in actual.groupby("cluster"):
        distances = np.linalg.norm(
            reference.points
            - reference.points[reference.labels == cluster].mean(axis=0),
            axis=1,
        )
        idx = np.searchsorted(reference.entities["product_id"], group.product_id)
        assert set(reference.labels[idx]) == {cluster} and group[
            "rank"
        ].tolist() == list(range(1, len(set(idx)) + 1))
        np.testing.assert_allclose(group.distance, distances[idx], atol=1e-9)
        np.testing.assert_allclose(
            group.distance,
            np.sort(distances[reference.labels == cluster])[:5],
            atol=1e-9,
        )


def test_niche_explanations_use_nearest_core_point(spark, folder, expected):
    reference, expected_rows = expected.products, []
    core_indices = np.flatnonzero(reference.roles == "core")
    for outlier_idx in np.flatnonzero(reference.labels == -1):
        core_idx = core_indices[
            brute_force.distances(
                reference.points[[outlier_idx]], reference.points[core_indices]
            ).argmin()
        ]
        deltas = reference.points[outlier_idx] - reference.points[core_idx]
        feature_idx = np.abs(deltas).argmax()
        product_id = reference.entities["product_id"][outlier_idx].as_py()
        expected_rows.append(
            (
                product_id,
                int(reference.labels[core_idx]),
                np.linalg.norm(deltas),
                PRODUCT_FEATURES[feature_idx],
                deltas[feature_idx],
            )
        )
    assert_result_equal(products.explain_niche_products(spark, folder), expected_rows)


def test_similar_products_are_exact_nearest_neighbors(spark, folder, expected):
    reference = expected.products
    has_sales = reference.entities["order_count"].to_numpy() > 0
    ids = reference.entities["product_id"].to_numpy()[has_sales]
    actual, exact = assert_true_neighbors(
        products.similar_products(spark, folder), ids, reference.points[has_sales]
    )
    np.testing.assert_allclose(actual, exact, atol=1e-9)


def test_similar_demand_approximates_nearest_neighbors(spark, folder, expected):
    share_exprs = ", ".join(
        f"avg((month = {month})::INT) AS m{month}" for month in range(1, 13)
    )
    monthly_shares = expected.sql(f"""
        SELECT product_id, {share_exprs} FROM (
            SELECT DISTINCT product_id, order_id, month(order_date) AS month
            FROM order_details JOIN order_headers USING (order_id) SEMI JOIN products USING (product_id)
        ) WHERE month IS NOT NULL GROUP BY product_id ORDER BY product_id""")
    ids = monthly_shares["product_id"].to_numpy()
    profiles = to_matrix(monthly_shares, monthly_shares.column_names[1:])
    actual, exact = assert_true_neighbors(
        products.similar_demand_approx(spark, folder), ids, profiles
    )
    assert (np.diff(actual, axis=1) >= 0).all()
    assert (actual <= 1.2 * exact + 1e-9).mean() >= 0.95


def test_slow_selling_products_match_sql(spark, folder, expected):
    assert_result_equal(
        products.slow_selling_products(spark, folder),
        expected.sql(plain_sql.SLOW_SELLING_PRODUCTS_SQL),
    )


def test_unusual_combinations_match_sql(spark, folder, expected):
    assert_result_equal(
        products.unusual_product_combinations(spark, folder),
        expected.sql(plain_sql.PRODUCT_PARTNERS_SQL),
    )


def test_co_purchase_groups_match_brute_force(spark, folder, expected, tmp_path):
    lines = zip(
        *expected.sql("SELECT order_id, product_id FROM order_details")
        .to_pydict()
        .values(),
        strict=True,
    )
    expected_labels = brute_force.co_purchase_labels(
        expected.products.entities["product_id"].to_pylist(), lines
    )
    assert_result_equal(
        products.co_purchase_groups(spark, folder, str(tmp_path)), expected_labels
    )
    assert Store(spark, tmp_path).tables == ["labels"]


def assert_estimates_close(estimates, exact):
    abs_error = np.abs(estimates - exact)
    has_sales = exact[:, 0] > 0
    assert (abs_error <= np.maximum(0.06 * exact, 1)).all() and not abs_error[
        exact == 0
    ].any()
    assert (
        (abs_error <= np.maximum(0.05 * exact, 1))[has_sales].mean(axis=0) >= 0.95
    ).all()


def test_sketches_estimate_high_cardinality_distinct_counts(spark):
    month_expr = "make_timestamp_ntz(2025, 1 + pmod(hash(id, product_id), 3), 1, 0, 0, 0) AS recorded_at"
    lines_df = spark.range(60_000).selectExpr(
        "id", "explode(sequence(0L, 39)) AS product_id"
    )
    lines_df = lines_df.selectExpr(
        "id div 2 + 5000 * product_id AS order_id", "product_id", month_expr
    )
    headers_df = spark.range(250_000).selectExpr(
        "id AS order_id", "id div 2 AS customer_id"
    )
    summaries_df = monthly_summaries(
        lines_df.selectExpr("*", "1D AS unit_price", "1D AS quantity"), headers_df
    )
    catalog_df = spark.range(40).selectExpr("id AS product_id", "'' AS product_name")
    actual = to_matrix(
        features_from_summaries(catalog_df, summaries_df).toArrow(),
        ["order_count", "unique_customers"],
    )
    assert_estimates_close(actual, np.tile([30_000, 15_000], (40, 1)))
    assert (actual != [30_000, 15_000]).mean() > 0.9


def test_features_from_summaries_approximate_exact_features(
    spark, folder, expected, tmp_path
):
    exact = expected.products.entities
    actual = to_sorted_table(
        products.product_features_approx(spark, folder, str(tmp_path)), "product_id"
    )
    count_columns = ["order_count", "unique_customers"]
    assert_result_equal(
        actual.drop_columns(count_columns), exact.drop_columns(count_columns)
    )
    assert actual["order_count"].type == pa.int64()
    assert_estimates_close(
        to_matrix(actual, count_columns), to_matrix(exact, count_columns)
    )
    assert Store(spark, tmp_path).tables == ["monthly_summaries"]
