from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq

from shoal.features.suppliers import SUPPLIER_FEATURES
from shoal.plans import plain_sql, suppliers
from shoal.sources.store import Store
from tests.support import brute_force
from tests.support.expected import ClusteringResult
from tests.support.tables import assert_result_equal, to_sorted_table, to_matrix

HALF_CENT_TOLERANCE = {"atol": 0.005 + 1e-9, "rtol": 0}


def test_supplier_features_match_sql(spark, folder, expected):
    assert_result_equal(
        suppliers.supplier_features(spark, folder),
        expected.sql(plain_sql.SUPPLIER_FEATURES_SQL),
    )


def test_segmentation_publishes_labels_and_reports(spark, folder, expected, tmp_path):
    assert_result_equal(
        suppliers.segment_suppliers(spark, folder, str(tmp_path)),
        expected.suppliers.table,
    )
    store = Store(spark, tmp_path)
    assert store.tables == [
        "labels",
        "products_by_orders",
        "report",
        "sales_by_price",
        "shares",
        "stats",
    ]
    assert store.details["n_clusters"] == expected.suppliers.labels.max() + 1


def test_segmentation_by_line_uses_line_item_supplier(spark, folder, expected):
    features = expected.sql(
        """
        SELECT s_suppkey AS supplier_id, s_name AS company_name, count(DISTINCT p_partkey) AS product_count,
               coalesce(sum(l_quantity), 0) AS total_sales, coalesce(avg(p_retailprice), 0) AS avg_price,
               count(DISTINCT l_orderkey) AS customer_count
        FROM supplier LEFT JOIN (lineitem JOIN part ON l_partkey = p_partkey) ON l_suppkey = s_suppkey GROUP BY ALL"""
    )
    assert_result_equal(
        suppliers.segment_suppliers_by_line(spark, folder),
        ClusteringResult.of(features, "supplier_id", 4, 2).table,
    )


def test_segmentation_by_sales_uses_sale_prices_and_distinct_customers(
    spark, folder, expected
):
    features = expected.sql(
        """WITH prices AS (
            SELECT supplier_id, avg(d.unit_price) AS price
            FROM products JOIN order_details d USING (product_id) GROUP BY ALL
        ), reach AS (
            SELECT supplier_id, avg(unique_customers) AS buyers FROM products JOIN p USING (product_id) GROUP BY ALL
        )
        SELECT supplier_id, product_count, total_sales,
               coalesce(price, 0) AS avg_sale_price, coalesce(buyers, 0) AS avg_customers
        FROM s LEFT JOIN prices USING (supplier_id) LEFT JOIN reach USING (supplier_id)""",
        s=expected.suppliers.entities,
        p=expected.products.entities,
    )
    assert_result_equal(
        suppliers.segment_suppliers_by_sales(spark, folder),
        ClusteringResult.of(features, "supplier_id", 4, 2).table,
    )


def test_publish_with_explicit_eps_partitions_by_cluster(
    spark, folder, expected, tmp_path
):
    reference = ClusteringResult.of(
        expected.suppliers.entities, "supplier_id", 4, 2, eps=0.1
    )
    assert_result_equal(
        suppliers.publish_supplier_clusters(spark, folder, str(tmp_path), eps=0.1),
        reference.table,
    )
    assert {path.name for path in tmp_path.rglob("cluster=*")} == {
        f"cluster={label}" for label in reference.labels
    }


def test_summary_counts_suppliers_clusters_and_outliers(spark, folder, expected):
    labels = expected.suppliers.labels.tolist()
    assert_result_equal(
        suppliers.supplier_summary(spark, folder),
        [(len(labels), max(labels) + 1, labels.count(-1))],
    )


def test_cluster_stats_match_pandas(spark, folder, expected):
    actual = to_sorted_table(suppliers.supplier_stats(spark, folder), "cluster")
    groups = expected.suppliers.table.to_pandas().groupby("cluster")
    expected_pdf = groups[list(SUPPLIER_FEATURES)].agg(["mean", "min", "max", "count"])
    assert actual.column_names == ["cluster", *map("_".join, expected_pdf.columns)]
    assert actual.schema.types[1:] == [
        pa.from_numpy_dtype(dtype) for dtype in expected_pdf.dtypes
    ]
    np.testing.assert_allclose(
        to_matrix(actual, actual.column_names[1:]), expected_pdf, **HALF_CENT_TOLERANCE
    )


def test_cluster_shares_match_sql(spark, folder, expected):
    expected_table = expected.sql(
        """SELECT cluster, if(cluster = -1, 'Outliers', 'Cluster ' || cluster) AS label, count(*) AS size,
                  round_even(1000 * size / sum(size) OVER (), 0) / 10 AS percent,
                  rank() OVER (ORDER BY size DESC) AS size_rank
        FROM labels GROUP BY cluster""",
        labels=expected.suppliers.table,
    )
    assert_result_equal(suppliers.supplier_shares(spark, folder), expected_table)


def test_report_is_written_in_sorted_order(spark, folder, expected, tmp_path):
    suppliers.supplier_report(spark, folder, str(tmp_path))
    files = sorted(Path(Store(spark, tmp_path).paths("report")[0]).glob("*.parquet"))
    actual = pa.concat_tables(map(pq.read_table, files)).to_pandas()
    expected_pdf = to_sorted_table(
        expected.suppliers.table, "cluster", "supplier_id"
    ).to_pandas()
    groups = expected_pdf.groupby("cluster")
    assert actual[["cluster", "supplier_id", "company_name"]].equals(
        expected_pdf[["cluster", "supplier_id", "company_name"]]
    )
    assert actual.cluster_size.tolist() == groups.cluster.transform("size").tolist()
    assert set(actual.n_outliers) == {(expected_pdf.cluster == -1).sum()} and set(
        actual.n_entities
    ) == {len(expected_pdf)}
    np.testing.assert_allclose(
        actual.avg_price, expected_pdf.avg_price, **HALF_CENT_TOLERANCE
    )
    for feature in SUPPLIER_FEATURES:
        np.testing.assert_allclose(
            actual[f"mean_{feature}"],
            groups[feature].transform("mean"),
            **HALF_CENT_TOLERANCE,
        )


def test_low_contribution_suppliers_match_sql(spark, folder, expected):
    expected_table = expected.sql(plain_sql.LOW_CONTRIBUTION_SUPPLIERS_SQL)
    assert_result_equal(
        suppliers.low_contribution_suppliers(spark, folder), expected_table
    )


def test_local_outlier_factors_match_brute_force(spark, folder, expected):
    k_distance, factor = brute_force.local_outlier_factors(expected.suppliers.points, 5)
    expected_data = {
        "supplier_id": expected.suppliers.entities["supplier_id"],
        "k_distance": k_distance,
        "outlier_factor": factor,
    }
    assert_result_equal(
        suppliers.supplier_outlier_factors(spark, folder), pa.table(expected_data)
    )


def test_spanning_tree_weights_match_brute_force(spark, folder, expected):
    actual = to_sorted_table(suppliers.supplier_spanning_tree(spark, folder), "step")
    weights = brute_force.mutual_reachability_distances(expected.suppliers.points, 5)
    src_idx, dst_idx = (
        np.searchsorted(expected.suppliers.entities["supplier_id"], actual[column])
        for column in ("supplier_a", "supplier_b")
    )
    assert (
        actual["step"].to_pylist() == list(range(1, len(weights)))
        and (src_idx < dst_idx).all()
    )
    np.testing.assert_allclose(actual["weight"], weights[src_idx, dst_idx], atol=1e-9)
    np.testing.assert_allclose(
        actual["weight"],
        [edge[0] for edge in brute_force.spanning_tree(weights)],
        atol=1e-9,
    )


def test_variable_density_segments_match_hdbscan(spark, folder, expected):
    labels = brute_force.hdbscan(expected.suppliers.points, 5, 5)
    expected_table = pa.table(
        {"supplier_id": expected.suppliers.entities["supplier_id"], "cluster": labels}
    )
    assert_result_equal(
        suppliers.variable_density_segments(spark, folder), expected_table
    )
