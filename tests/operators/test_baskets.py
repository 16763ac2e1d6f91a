from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql.functions import spark_partition_id

from shoal.operators.baskets import partner_statistics
from shoal.operators.bulk_orders import count_pairs, split_orders
from shoal.session import SHUFFLE_TASK_ROWS
from tests.support.tables import assert_result_equal, to_sorted_table


@pytest.mark.parametrize("bulk_size", [1, 6, 1000])
def test_result_is_independent_of_bulk_size(spark, bulk_size):
    rng = np.random.default_rng(0)
    orders = [
        rng.integers(0, 45, size).tolist()
        for size in [1, 2, 2, 3, 3, 3, 4, 4, 5, 5, 6, 9, 14, 30]
    ]
    orders += [list(range(50, 58)), list(range(50, 58)), [51, 57], [58], [58, 99]]
    expected_rows = []
    for product in range(60):
        partner_counts = Counter(
            partner
            for order in orders
            if product in order
            for partner in set(order) - {product, 99}
        )
        num_one_off = list(partner_counts.values()).count(1)
        top_partner = min(
            partner_counts,
            key=lambda partner: (-partner_counts[partner], partner),
            default=None,
        )
        expected_rows.append(
            (
                product,
                len(partner_counts),
                num_one_off,
                num_one_off / len(partner_counts) if partner_counts else None,
                top_partner,
                partner_counts[top_partner],
            )
        )
    lines = [
        (order_id, product)
        for order_id, order in enumerate(orders)
        for product in order
    ]
    lines = spark.createDataFrame(lines, "order_id long, product_id long")
    assert_result_equal(
        partner_statistics(spark.range(60).toDF("product_id"), lines, bulk_size),
        expected_rows,
    )


def test_full_catalogue_order_is_not_expanded_into_pairs(spark):
    products = spark.range(200_000).toDF("product_id")
    # Each product appears in the full-catalogue order and in one of 50,000 four-product bulk orders.
    lines = products.selectExpr(
        "explode(array(-1L, product_id div 4)) AS order_id", "product_id"
    )
    actual = partner_statistics(products, lines, bulk_size=3)
    top_partner_check = "top_partner_id = product_id div 4 * 4 + int(product_id % 4 = 0) AS is_lowest_mate"
    stats = actual.selectExpr(
        "n_partners", "one_off_partners", "top_partner_orders", top_partner_check
    )
    assert_result_equal(
        stats.groupBy(stats.columns).count(), [(199_999, 199_996, 2, True, 200_000)]
    )


def test_independent_bulk_orders_are_counted_exactly_without_materializing_pairs(spark):
    incidence = np.random.default_rng(0).random((20_000, 40)) < 0.5
    lines = spark.createDataFrame(
        pa.table(list(np.nonzero(incidence)), ["product_id", "order_id"])
    )
    actual = to_sorted_table(
        partner_statistics(spark.range(len(incidence)).toDF("product_id"), lines),
        "product_id",
    )
    for block in np.split(np.arange(len(incidence)), 20):
        cooccurrence = incidence[block].astype(np.float32) @ incidence.T.astype(
            np.float32
        )
        cooccurrence[np.arange(len(block)), block] = 0
        expected_columns = [
            block,
            (cooccurrence > 0).sum(1),
            (cooccurrence == 1).sum(1),
            cooccurrence.argmax(1),
            cooccurrence.max(1),
        ]
        np.testing.assert_array_equal(
            actual.drop_columns("one_off_share").take(block).columns, expected_columns
        )


def test_partition_count_scales_with_pair_count(spark, settings):
    settings({SHUFFLE_TASK_ROWS: 500, "spark.sql.shuffle.partitions": 2})
    lines = spark.range(600).selectExpr("id div 20 AS order_id", "id AS product_id")
    pairs = count_pairs(
        *split_orders(lines.select("product_id"), lines, bulk_size=1000)
    )
    partition_sizes = [
        row_count
        for _, row_count in pairs.groupBy(spark_partition_id()).count().collect()
    ]
    assert sum(partition_sizes) == 30 * 190 and max(partition_sizes) <= 750


def test_pair_in_every_order_is_counted_exactly(spark, settings):
    settings({SHUFFLE_TASK_ROWS: 100})
    lines = spark.range(400).selectExpr(
        "id AS order_id", "explode(array(0, 1, id + 2)) AS product_id"
    )
    expected_rows = [
        (product, 401, 400, 400 / 401, 1 - product, 400) for product in (0, 1)
    ]
    expected_rows += [(product, 2, 2, 1, 0, 1) for product in range(2, 402)]
    assert_result_equal(
        partner_statistics(spark.range(402).toDF("product_id"), lines), expected_rows
    )


@pytest.mark.parametrize("bulk_size", [2, 1000])
def test_null_ids_and_duplicate_rows(spark, bulk_size):
    products = spark.createDataFrame(
        [(1,), (2,), (2,), (3,), (4,), (None,)], "product_id long"
    )
    # Lines with a null order_id are treated as a single order.
    lines = [
        (None, 1),
        (None, 2),
        (None, 3),
        (7, 2),
        (7, 3),
        (7, 3),
        (7, None),
        (8, 4),
        (8, 4),
    ]
    actual = partner_statistics(
        products,
        spark.createDataFrame(lines, "order_id long, product_id long"),
        bulk_size,
    )
    no_partner_rows = [(product, 0, 0, None, None, 0) for product in (4, None)]
    assert_result_equal(
        actual,
        [
            (1, 2, 2, 1, 2, 1),
            *[(2, 2, 1, 0.5, 3, 2)] * 2,
            (3, 2, 1, 0.5, 2, 2),
            *no_partner_rows,
        ],
    )


def test_empty_order_lines_yield_no_partners(spark):
    lines = spark.createDataFrame([], "order_id long, product_id long")
    assert_result_equal(
        partner_statistics(spark.range(1).toDF("product_id"), lines),
        [(0, 0, 0, None, None, 0)],
    )
