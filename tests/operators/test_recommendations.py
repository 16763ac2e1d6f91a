from collections import Counter

import pytest

from shoal.operators import recommendations
from shoal.operators.joins import HotKeys
from shoal.operators.recommendations import recommend_popular_products
from shoal.session import SHUFFLE_TASK_ROWS
from tests.support.tables import assert_result_equal

CUSTOMER_SCHEMA = "customer_id string, market long"
PURCHASE_SCHEMA = "customer_id string, market long, product_id long"


def brute_force_recommendations(customers, purchases, top_n):
    distinct_purchases = set(purchases)
    buyer_counts = Counter(
        (market, product) for _, market, product in distinct_purchases
    )
    expected_rows = []
    for customer, market in set(customers):
        candidates = [
            key
            for key in buyer_counts
            if key[0] == market and (customer, *key) not in distinct_purchases
        ]
        top_candidates = sorted(candidates, key=lambda key: (-buyer_counts[key], key))[
            :top_n
        ]
        expected_rows += [
            (customer, rank, key[1], buyer_counts[key])
            for rank, key in enumerate(top_candidates, start=1)
        ]
    return expected_rows


def test_low_ranked_purchases_are_pruned_before_sorting(spark, monkeypatch):
    customers = [(f"c{i}", 7) for i in range(200)]
    purchases = [(f"c{product % 200}", 7, product) for product in range(4000)]
    sorted_row_counts = []
    original_top_rows = recommendations.top_rows

    def spy_top_rows(df, *args):
        sorted_row_counts.append(df.count())
        return original_top_rows(df, *args)

    monkeypatch.setattr(recommendations, "top_rows", spy_top_rows)
    purchases_df = spark.createDataFrame(purchases, PURCHASE_SCHEMA)
    actual = recommend_popular_products(
        spark.createDataFrame(customers, CUSTOMER_SCHEMA), purchases_df, 5
    )
    assert_result_equal(actual, brute_force_recommendations(customers, purchases, 5))
    assert sorted_row_counts[0] <= 3 * len(customers)


@pytest.mark.parametrize("is_dealt", [False, True])
def test_handles_heavy_buyers_duplicates_and_null_customers(spark, settings, is_dealt):
    settings({SHUFFLE_TASK_ROWS: 400})
    # Each customer has bought the first N products. For some, N is just enough to exhaust the top-ranked candidates.
    product_counts = {
        "all": 200,
        "": 63,
        "fits": 64,
        "beyond": 65,
        "far": 130,
        None: 69,
        "one": 1,
        "idle": 0,
    }
    customers = [(customer, 7) for customer in product_counts] * 2 + [
        ("alone", 8),
        ("nowhere", None),
    ]
    purchases = [
        (customer, 7, product)
        for customer, count in product_counts.items()
        for product in range(count)
    ]
    purchases += [("all", 7, 0), (None, 7, 0), ("one", 7, 0)] * 200
    purchases_df = spark.createDataFrame(purchases, PURCHASE_SCHEMA)
    skew_args = (
        (HotKeys.find(purchases_df, ["product_id"], 60), len(purchases))
        if is_dealt
        else ()
    )
    actual = recommend_popular_products(
        spark.createDataFrame(customers, CUSTOMER_SCHEMA), purchases_df, 5, *skew_args
    )
    assert_result_equal(actual, brute_force_recommendations(customers, purchases, 5))


def test_returns_no_recommendations_without_purchases(spark):
    customers_df = spark.createDataFrame([("A", 7)], CUSTOMER_SCHEMA)
    purchases_df = spark.createDataFrame([], PURCHASE_SCHEMA)
    assert recommend_popular_products(customers_df, purchases_df, 5).isEmpty()
