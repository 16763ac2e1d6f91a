import numpy as np
import pyarrow as pa
import pytest

from shoal.plans import plain_sql, refresh
from shoal.sources.store import Store
from tests.support import brute_force
from tests.support.expected import ClusteringResult
from tests.support.tables import SAMPLE_TABLES, assert_result_equal, write_tables


@pytest.fixture(scope="module")
def is_new(expected):
    new_products = expected.sql(
        "SELECT product_id FROM order_details GROUP BY ALL HAVING min(recorded_at) >= '2025-01-01'"
    )
    return np.isin(expected.products.entities["product_id"], new_products["product_id"])


def test_catalog_merge_is_idempotent(spark, folder, expected, tmp_path):
    for _ in range(2):
        assert_result_equal(
            refresh.merge_product_changes(spark, folder, str(tmp_path)),
            expected.sql(plain_sql.MERGED_CATALOG_SQL),
        )
    assert Store(spark, tmp_path).version == 2


def test_late_arriving_change_does_not_overwrite_newer_change(spark, tmp_path):
    deleted = (7, 1, "delete", None, None, None, None, "2026-04-03")
    renamed = (9, 2, "update", "New", 2, 1, 1, "2026-04-03")
    stale = [
        (5, 1, "update", "Back", 1, 1, 1, "2026-04-02"),
        (8, 2, "update", "Same time", 1, 1, 1, "2026-04-03"),
    ]
    for changes in ([deleted, renamed, renamed], stale):
        source = write_tables(
            tmp_path, products=SAMPLE_TABLES["products"][:3], product_changes=changes
        )
        catalog_df = refresh.merge_product_changes(
            spark, source, str(tmp_path / "catalog")
        )
        assert_result_equal(
            catalog_df, [(2, "New", 2, 1, 1, 9), (3, "Oil", 2, 6, None, None)]
        )


def test_feature_refresh_writes_only_affected_products(
    spark, folder, expected, tmp_path
):
    expected_table = expected.sql(plain_sql.REFRESHED_PRODUCT_FEATURES_SQL)
    for _ in range(2):
        assert_result_equal(
            refresh.refresh_product_features(spark, folder, str(tmp_path)),
            expected_table,
        )
    assert_result_equal(
        spark.read.parquet(Store(spark, tmp_path).paths("features")[-1]),
        expected_table.filter(expected_table["touched"]),
    )


def test_supplier_refresh_keeps_history(spark, folder, expected, tmp_path):
    features = expected.sql(
        plain_sql.SUPPLIER_FEATURES_TEMPLATE.format(
            products=f"({plain_sql.MERGED_CATALOG_SQL})"
        )
    )
    expected_table = expected.sql(
        """SELECT later.* EXCLUDE (company_name, cluster), earlier.cluster AS old_cluster, later.cluster,
                  ['clustered', 'new_outlier', 'former_outlier', 'still_outlier']
                      [1 + (later.cluster = -1)::INT + 2 * (earlier.cluster = -1)::INT] AS status
        FROM later JOIN earlier USING (supplier_id)""",
        earlier=expected.suppliers.table,
        later=ClusteringResult.of(features, "supplier_id", 4, 2).table,
    )
    for _ in range(2):
        assert_result_equal(
            refresh.refresh_supplier_segments(spark, folder, str(tmp_path)),
            expected_table,
        )
    assert_result_equal(
        Store(spark, tmp_path).read("history").groupBy("run").count(),
        [(1, len(expected_table)), (2, len(expected_table))],
    )


def test_feature_refresh_preserves_changes_from_previous_batch(spark, tmp_path):
    first_batch = [
        (2, 10, 1, "update", 20, 2, "2026-04-02"),
        (3, 10, 2, "delete", None, None, "2026-04-02"),
    ]
    second_batch = [
        (4, 11, 1, "delete", None, None, "2026-04-03"),
        (1, 10, 1, "update", 99, 9, "2026-04-01"),
    ]
    for changes in (first_batch, second_batch):
        source = write_tables(tmp_path, **SAMPLE_TABLES, order_detail_changes=changes)
        features_df = refresh.refresh_product_features(
            spark, source, str(tmp_path / "features")
        )
    assert_result_equal(
        features_df.filter("touched"),
        [(1, "Tea", 16, 2, 4, 2, True), (2, "Jam", None, 0, None, 0, True)],
    )


def test_supplier_refresh_detects_changed_lines_and_preserves_previous_changes(
    spark, tmp_path
):
    supplier_change = (1, 3, "update", "Oil", 3, 6, 1, "2026-04-02")
    lines = SAMPLE_TABLES["order_details"]
    for changes, extra_lines, expected_units in (
        ([supplier_change], [], 30),
        ([], lines[-1:] * 2, 70),
    ):
        source = write_tables(
            tmp_path,
            **{**SAMPLE_TABLES, "order_details": lines + extra_lines},
            product_changes=changes,
        )
        labels_df = refresh.refresh_supplier_segments(
            spark, source, str(tmp_path / "labels")
        )
        assert_result_equal(
            labels_df.select("supplier_id", "total_sales"),
            [(1, 13), (2, 0), (3, expected_units)],
        )


def test_new_products_are_assigned_by_saved_model(spark, folder, expected, is_new):
    all_products = expected.products
    model = ClusteringResult.of(
        all_products.entities.filter(~is_new), "product_id", 4, 5
    )
    values = all_products.values[is_new]
    points = brute_force.z_scores(values, model.values)
    expected_data = {
        "product_id": all_products.entities["product_id"].filter(is_new),
        "cluster": model.assign(values),
        "core_distance": brute_force.nearest_distances(
            model.points[model.roles == "core"], 1, points
        )[:, 0],
    }
    assert_result_equal(
        refresh.assign_new_products(spark, folder), pa.table(expected_data)
    )


def test_incremental_clustering_matches_full_recompute(
    spark, folder, expected, is_new, tmp_path
):
    points = brute_force.z_scores(
        expected.products.values, expected.products.values[~is_new]
    )
    old_labels = np.zeros(len(points), dtype=np.int64)
    old_labels[~is_new] = brute_force.dbscan(points[~is_new], 0.05, 5)[0]
    expected_data = {
        "product_id": expected.products.entities["product_id"],
        "is_new": is_new,
        "old_cluster": pa.array(old_labels, mask=is_new),
        "cluster": brute_force.dbscan(points, 0.05, 5)[0],
    }
    for _ in range(2):
        assert_result_equal(
            refresh.extend_product_clusters(spark, folder, str(tmp_path)),
            pa.table(expected_data),
        )
    assert Store(spark, tmp_path).version == 2
