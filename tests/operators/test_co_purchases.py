import numpy as np
import pytest

from shoal.operators import bulk_orders
from shoal.operators.co_purchases import Affinity, co_purchase_clusters
from tests.support.brute_force import co_purchase_labels
from tests.support.tables import assert_result_equal


@pytest.mark.parametrize("bulk_size", [1, 4, 1000])
def test_clusters_are_independent_of_bulk_size(spark, bulk_size, monkeypatch):
    monkeypatch.setattr(bulk_orders, "BLOCK_CLASSES", 3)
    rng = np.random.default_rng(1)
    orders = [
        (rng.integers(0, 12, rng.integers(2, 8)) + 10 * (order_id % 7)).tolist()
        for order_id in range(90)
    ]
    orders += [list(range(80, 86))] * 2 + [[85, 86, 87]] * 2 + [[88, 89, 404]] * 3
    order_lines = [
        (order_id, product_id)
        for order_id, order in enumerate(orders)
        for product_id in order
    ]
    expected_rows = co_purchase_labels(range(92), order_lines, one_in=4)
    assert {role for *_, role, _ in expected_rows} == {"core", "border", "outlier"}
    input_dfs = spark.range(92).toDF("product_id"), spark.createDataFrame(
        order_lines, "order_id long, product_id long"
    )
    assert_result_equal(
        co_purchase_clusters(*input_dfs, Affinity(2, 4), bulk_size=bulk_size),
        expected_rows,
    )


def test_full_catalogue_orders_are_not_expanded_into_pairs(spark):
    products_df = spark.range(100_000).toDF("product_id")
    actual = co_purchase_clusters(
        products_df,
        products_df.selectExpr("explode(array(1L, 2L)) AS order_id", "product_id"),
    )
    assert_result_equal(
        actual.groupBy(actual.columns[1:]).count(), [(2, 99_999, "core", 0, 100_000)]
    )
