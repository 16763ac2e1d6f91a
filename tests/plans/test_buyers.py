import numpy as np

from shoal.plans import buyers, plain_sql
from shoal.sources.store import Store
from tests.support import brute_force
from tests.support.expected import (
    ORDER_FEATURES_SQL,
    ClusteringResult,
    cluster_by_group,
)
from tests.support.tables import assert_result_equal, to_matrix

SALES_JOIN_SQL = "customers JOIN order_headers USING (customer_id) JOIN order_details USING (order_id)"
ORDER_PATTERN_AGGS_SQL = """count(DISTINCT order_id) AS total_orders, avg(unit_price * quantity) AS avg_order_amount,
    avg(quantity) AS avg_products_per_order"""
ORDERS_SUBQUERY = f"({ORDER_FEATURES_SQL.format(lines='order_details')})"
MEMBERS_SQL = """
SELECT cluster, count(*) AS member_count,
       string_agg(coalesce(country, '(null)'), ', ' ORDER BY country NULLS FIRST) AS members
FROM labels GROUP BY cluster
"""


def test_country_features(spark, folder, expected):
    assert_result_equal(
        buyers.country_features(spark, folder),
        expected.sql(plain_sql.COUNTRY_FEATURES_SQL),
    )


def test_country_segmentation_publishes_member_lists(spark, folder, expected, tmp_path):
    assert_result_equal(
        buyers.segment_countries(spark, folder, str(tmp_path)), expected.countries.table
    )
    store = Store(spark, tmp_path)
    assert_result_equal(
        store.read("members").drop("part"),
        expected.sql(MEMBERS_SQL, labels=expected.countries.table),
    )
    assert store.details["n_clusters"] == expected.countries.labels.max() + 1


def test_long_member_lists_are_published_in_parts(
    spark, folder, expected, tmp_path, spread_out
):
    buyers.segment_countries(spark, folder, str(tmp_path), list_bytes=50)
    parts = Store(spark, tmp_path).read("members").toArrow()
    assert max(map(len, parts["members"].to_pylist())) < 100
    aggs_sql = "sum(member_count)::BIGINT AS member_count, string_agg(members, ', ' ORDER BY part) AS members"
    merged_members = expected.sql(
        f"SELECT cluster, {aggs_sql} FROM parts GROUP BY cluster", parts=parts
    )
    assert_result_equal(
        merged_members, expected.sql(MEMBERS_SQL, labels=expected.countries.table)
    )


def test_segment_nations_from_warehouse_tables(spark, folder, expected):
    features = expected.sql(f"""
        WITH customers AS (
            SELECT c_custkey AS customer_id, n_name AS country
            FROM customer LEFT JOIN nation ON c_nationkey = n_nationkey
        ), order_headers AS (SELECT o_orderkey AS order_id, o_custkey AS customer_id FROM orders),
        order_details AS ({plain_sql.WAREHOUSE_ORDER_LINES_SQL})
        {plain_sql.COUNTRY_FEATURES_SQL}""")
    assert_result_equal(
        buyers.segment_nations(spark, folder),
        ClusteringResult.of(features, "country", 3, 3).table,
    )


def test_explain_outlier_countries_ranks_buyers_by_leave_one_out_shift(
    spark, folder, expected
):
    clustering, expected_rows = expected.countries, []
    for country_idx in np.flatnonzero(clustering.labels == -1):
        leave_one_out = expected.sql(
            f"""WITH sales AS (FROM {SALES_JOIN_SQL} WHERE country IS NOT DISTINCT FROM (SELECT country FROM unusual))
            SELECT buyer, {ORDER_PATTERN_AGGS_SQL}
            FROM (SELECT DISTINCT customer_id AS buyer FROM sales) LEFT JOIN sales ON customer_id != buyer
            GROUP BY buyer ORDER BY buyer""",
            unusual=clustering.entities.slice(country_idx, 1),
        )
        features = to_matrix(leave_one_out, leave_one_out.column_names[1:])
        shifts = np.linalg.norm(
            brute_force.z_scores(features, clustering.values)
            - clustering.points[country_idx],
            axis=1,
        )
        for rank, buyer_idx in enumerate(
            np.argsort(-np.nan_to_num(shifts, nan=np.inf), stable=True)[:3], start=1
        ):
            shift_and_cluster = (
                (None, None)
                if np.isnan(shifts[buyer_idx])
                else (shifts[buyer_idx], clustering.assign(features)[buyer_idx])
            )
            expected_rows.append(
                (
                    clustering.entities["country"][country_idx].as_py(),
                    rank,
                    leave_one_out["buyer"][buyer_idx].as_py(),
                    *shift_and_cluster,
                )
            )
    assert_result_equal(buyers.explain_outlier_countries(spark, folder), expected_rows)


def test_country_members(spark, folder, expected):
    assert_result_equal(
        buyers.country_members(spark, folder),
        expected.sql(MEMBERS_SQL, labels=expected.countries.table),
    )


def test_segment_countries_with_order_level_features(spark, folder, expected):
    features = expected.sql(
        f"""
        SELECT country, count(*) AS total_orders, avg(amount) AS amount_per_order,
               avg(product_count) AS products_per_order
        FROM customers JOIN order_headers USING (customer_id) JOIN {ORDERS_SUBQUERY} USING (order_id) GROUP BY country"""
    )
    assert_result_equal(
        buyers.segment_countries_per_order(spark, folder),
        ClusteringResult.of(features, "country", 3, 3).table,
    )


def test_each_month_is_segmented_independently(spark, folder, expected):
    months = expected.sql(f"""
        SELECT date_trunc('month', order_date)::DATE AS order_month, country, {ORDER_PATTERN_AGGS_SQL}
        FROM {SALES_JOIN_SQL} WHERE order_date IS NOT NULL GROUP BY ALL""")
    finite_predicate = "isfinite(avg_order_amount) AND isfinite(avg_products_per_order)"
    labels = cluster_by_group(
        expected.sql(f"FROM months WHERE {finite_predicate}", months=months),
        "order_month",
        "country",
        3,
        3,
    )
    unlabelled_sql = (
        f"SELECT *, NULL FROM months WHERE ({finite_predicate}) IS NOT TRUE"
    )
    expected_table = expected.sql(
        f"SELECT * EXCLUDE (eps) FROM labels UNION ALL {unlabelled_sql}", labels=labels
    )
    assert_result_equal(
        buyers.segment_countries_by_month(spark, folder), expected_table
    )


def test_segment_customers(spark, folder, expected):
    features = expected.sql(
        f"SELECT customer_id, country, {ORDER_PATTERN_AGGS_SQL} FROM {SALES_JOIN_SQL} GROUP BY ALL"
    )
    assert_result_equal(
        buyers.segment_customers(spark, folder),
        ClusteringResult.of(features, "customer_id", 3, 3).table,
    )


def test_segment_orders(spark, folder, expected, tmp_path):
    features = expected.sql(
        f"""
        SELECT order_id, country, amount, units, product_count
        FROM {ORDERS_SUBQUERY} LEFT JOIN order_headers USING (order_id) LEFT JOIN customers USING (customer_id)"""
    )
    labels = ClusteringResult.of(features, "order_id", 3, 3).table
    assert_result_equal(buyers.segment_orders(spark, folder, str(tmp_path)), labels)
    counts_sql = """SELECT country, count(*) AS n_orders, count(*) FILTER (cluster = -1) AS n_outliers
        FROM labels GROUP BY country"""
    assert_result_equal(
        Store(spark, tmp_path).read("by_country"),
        expected.sql(counts_sql, labels=labels),
    )
