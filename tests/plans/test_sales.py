import numpy as np
import pytest

from shoal.plans import sales
from tests.support.tables import assert_result_equal, to_sorted_table


@pytest.fixture(scope="module")
def labelled_lines(expected):
    return expected.sql(
        """SELECT order_id, product_id, d.unit_price, quantity, date_trunc('month', order_date)::DATE AS order_month,
                  p.cluster AS product_cluster, s.cluster AS supplier_cluster, buyer.cluster AS country_cluster,
                  coalesce(p.cluster = -1 OR s.cluster = -1 OR buyer.cluster = -1, false) AS any_outlier
        FROM order_details d LEFT JOIN order_headers USING (order_id)
        LEFT JOIN p USING (product_id) LEFT JOIN products USING (product_id) LEFT JOIN s USING (supplier_id)
        LEFT JOIN (
            SELECT customer_id, cluster FROM customers JOIN c ON c.country IS NOT DISTINCT FROM customers.country
        ) buyer USING (customer_id)""",
        p=expected.products.table,
        s=expected.suppliers.table,
        c=expected.countries.table,
    )


def test_every_order_line_is_labelled_once(spark, folder, labelled_lines, tmp_path):
    assert_result_equal(
        sales.label_order_lines(spark, folder, str(tmp_path)), labelled_lines
    )
    assert len(list(tmp_path.rglob("order_month=*"))) == len(
        labelled_lines["order_month"].unique()
    )


def test_sales_matrix_matches_sql(spark, folder, expected, labelled_lines):
    expected_table = expected.sql(
        """SELECT country_cluster, product_cluster, count(*) AS n_lines, count(DISTINCT order_id) AS n_orders,
                  coalesce(sum(unit_price * quantity), 0) AS revenue,
                  revenue / nullif(sum(revenue) OVER (PARTITION BY country_cluster), 0) AS revenue_share
        FROM lines WHERE country_cluster IS NOT NULL AND product_cluster IS NOT NULL GROUP BY 1, 2""",
        lines=labelled_lines,
    )
    assert_result_equal(sales.segment_sales_matrix(spark, folder), expected_table)


def test_approximate_reach_is_within_tolerance(spark, folder, expected):
    exact = expected.sql(
        """SELECT cluster, period, count(*) AS n_lines, count(DISTINCT customer_id) AS n_customers FROM (
            SELECT cluster, customer_id, unnest(['all', year(order_date)::VARCHAR]) AS period
            FROM order_details JOIN order_headers USING (order_id) JOIN p USING (product_id)
        ) WHERE customer_id IS NOT NULL AND period IS NOT NULL GROUP BY ALL ORDER BY ALL""",
        p=expected.products.table,
    )
    actual = to_sorted_table(
        sales.segment_reach_approx(spark, folder), "cluster", "period"
    )
    assert_result_equal(
        actual.drop_columns("n_customers"), exact.drop_columns("n_customers")
    )
    np.testing.assert_allclose(actual["n_customers"], exact["n_customers"], rtol=0.03)
