import pytest

from shoal.operators.recommendations import recommend_popular_products
from shoal.plans import decisions, plain_sql
from shoal.sources.store import Store
from tests.support.tables import assert_result_equal


def test_supplier_exit_impact(spark, folder, expected, tmp_path):
    expected_table = expected.sql(
        plain_sql.SUPPLIER_EXIT_TEMPLATE.format(eps=expected.products.eps)
    )
    assert_result_equal(
        decisions.supplier_exit_impact(spark, folder, str(tmp_path)), expected_table
    )
    assert (
        Store(spark, tmp_path).read("irreplaceable").count()
        == sum(expected_table["n_irreplaceable"].to_pylist())
        > 0
    )


def test_no_product_is_replaceable_when_all_suppliers_exit(spark, folder):
    actual = decisions.supplier_exit_impact(spark, folder, share=2).toArrow()
    assert (
        actual["n_sold"] == actual["n_irreplaceable"]
        and sum(actual["n_sold"].to_pylist()) > 0
    )
    assert decisions.supplier_exit_impact(spark, folder, share=-1).isEmpty()


def test_recommend_from_peer_countries(spark, folder, expected):
    expected_table = expected.sql(
        plain_sql.PEER_RECOMMENDATIONS_SQL, country_labels=expected.countries.table
    )
    assert_result_equal(
        decisions.recommend_from_peer_countries(spark, folder), expected_table
    )


@pytest.mark.parametrize("count", [5, 70])
def test_recommendations_skip_long_runs_of_purchased_products(spark, spread_out, count):
    unpurchased_by_buyer = {0: [], 1: [63, 64, 128, 299], 2: list(range(300))}
    customers_df = spark.createDataFrame(
        [(0, 7), (1, 7), (2, 7), (3, 8)], "customer_id long, market long"
    )
    rows = [
        (buyer, 7, product)
        for buyer, unpurchased in unpurchased_by_buyer.items()
        for product in range(300)
        if product not in unpurchased
    ]
    purchases_df = spark.createDataFrame(
        rows * 2, "customer_id long, market long, product_id long"
    )
    buyer_counts = {
        product: 2 - (product in unpurchased_by_buyer[1]) for product in range(300)
    }
    expected_rows = [
        (buyer, rank, product, buyer_counts[product])
        for buyer, unpurchased in unpurchased_by_buyer.items()
        for rank, product in enumerate(
            sorted(unpurchased, key=buyer_counts.get, reverse=True)[:count], start=1
        )
    ]
    assert_result_equal(
        recommend_popular_products(customers_df, purchases_df, count), expected_rows
    )
