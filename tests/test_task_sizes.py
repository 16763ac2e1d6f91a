"""Test that shuffle partition counts scale with the number of order lines and do not affect results."""

import re
from contextlib import suppress
from threading import Lock

import pytest
from pyspark.sql.functions import spark_partition_id

from shoal.features.products import Demand, join_order_headers, yearly_product_features
from shoal.plans import history, plain_sql, products, refresh, tuning
from shoal.plans.flows import COUNTRIES, PRODUCTS, SUPPLIERS
from shoal.session import BROADCAST_BYTES, MAX_TASK_ROWS, SHUFFLE_TASK_ROWS
from shoal.sources.tables import ParquetTables
from tests.support.expected import ExpectedResults
from tests.support.tables import assert_result_equal, write_tables

TASK_ROWS = 150

# Synthetic orders with hot product and customer keys, null customers and dates, a huge order and duplicate lines.
ORDER_HEADERS = [
    (
        order,
        ["main", None, f"c{order % 41}", ""][order % 4],
        f"{2023 + order % 3}-03-{1 + order % 28:02}",
    )
    for order in range(880)
] + [(order, "main", None) for order in range(880, 900)]
ORDER_LINES = [
    (
        order,
        product,
        None if order % 17 == 0 else order % 13,
        1 + order % 5,
        f"{2023 + order % 3}-04-01",
    )
    for order in range(920)
    for product in (
        0,
        1 + order % 71,
        1 + order % 67,
        *(range(90) if order == 6 else ()),
    )
]


@pytest.fixture
def shop(settings, tmp_path):
    settings({SHUFFLE_TASK_ROWS: TASK_ROWS, MAX_TASK_ROWS: 60, BROADCAST_BYTES: 0})
    settings(
        {"spark.sql.shuffle.partitions": 2, "spark.sql.autoBroadcastJoinThreshold": -1}
    )
    return write_tables(
        tmp_path,
        suppliers=[(supplier, f"s{supplier}") for supplier in range(50)],
        products=[
            (product, f"p{product}", product % 45, 1 + product % 7)
            for product in range(95)
            if product != 9
        ],
        customers=[
            ("main", "X"),
            ("", None),
            *((f"c{customer}", "XYZ"[customer % 3]) for customer in range(40)),
        ],
        order_headers=ORDER_HEADERS,
        order_details=ORDER_LINES,
    )


@pytest.fixture(
    params=[{}, {MAX_TASK_ROWS: 10_000}, {BROADCAST_BYTES: 1 << 20}],
    ids=["hot", "even", "broadcast"],
)
def any_shop(request, shop, settings):
    """Return the `shop` dataset, parametrized with limits that trigger each join and aggregation strategy."""
    settings(request.param)
    return shop


class Planned(Exception):
    """Raised to stop a job once the query plan over the order lines has been captured."""


@pytest.fixture
def sized_shuffles(spark, shop, monkeypatch, capsys):
    """Return a function that lists, per feature table of a job, the leading keys of shuffles sized by row count."""
    df_class = type(spark.range(0))
    shuffle_keys = []
    stdout_lock = Lock()
    original_checkpoint = df_class.checkpoint

    def inspect_plan(df):
        with stdout_lock:
            df.explain()
            shuffles = re.findall(
                r"Exchange hashpartitioning\((\w+)#.*, (\d+)\),",
                capsys.readouterr().out,
            )
        if keys := {
            key
            for key, num_partitions in shuffles
            if int(num_partitions) >= 2 * len(ORDER_HEADERS) / TASK_ROWS
        }:
            shuffle_keys.append(sorted(keys - {"order_year"}))
            raise Planned
        return original_checkpoint(df)

    def capture_shuffle_keys(job):
        with suppress(Planned):
            inspect_plan(job(spark, shop))
        return sorted(shuffle_keys)

    monkeypatch.setattr(df_class, "checkpoint", inspect_plan)
    return capture_shuffle_keys


def get_max_partition_rows(df):
    return max(
        row_count for _, row_count in df.groupBy(spark_partition_id()).count().collect()
    )


def test_order_line_partition_sizes_are_bounded(spark, shop):
    _, lines_df, headers_df = PRODUCTS.read(ParquetTables(spark, shop))
    sales_df = join_order_headers(lines_df, headers_df)
    demand = Demand.of(lines_df)
    repartitioned_df, _ = demand.best_sellers.share_out(
        sales_df, ["order_id"], demand.lines
    )
    assert get_max_partition_rows(sales_df) <= 2 * TASK_ROWS
    assert get_max_partition_rows(repartitioned_df) <= 3 * TASK_ROWS


def test_product_features_with_many_partitions(spark, any_shop):
    assert_result_equal(
        PRODUCTS.entities(spark, any_shop),
        ExpectedResults(any_shop).sql(plain_sql.PRODUCT_FEATURES_SQL),
    )


def test_yearly_features_with_many_partitions(spark, any_shop):
    tables = ParquetTables(spark, any_shop)
    source_dfs = (
        tables.read("products"),
        tables.read("order_details"),
        tables.read("order_headers", "order_date"),
    )
    assert_result_equal(
        yearly_product_features(*source_dfs),
        ExpectedResults(any_shop).sql(plain_sql.YEARLY_PRODUCT_FEATURES_SQL),
    )


def test_small_input_is_summed_in_source_order(spark, tmp_path):
    headers = [(order, customer, "2024-01-01") for order, customer in enumerate("CBA")]
    lines = [(order, 1, price, 1) for order, price in enumerate([0.1, 0.2, 0.3])]
    tables = ParquetTables(
        spark,
        write_tables(
            tmp_path, products=[(1,)], order_headers=headers, order_details=lines
        ),
    )
    source_dfs = (
        tables.read("products"),
        tables.read("order_details"),
        tables.read("order_headers", "order_date"),
    )
    assert (
        yearly_product_features(*source_dfs).first().avg_price == (0.1 + 0.2 + 0.3) / 3
    )


def test_slow_selling_products_with_many_partitions(spark, any_shop):
    expected_table = ExpectedResults(any_shop).sql(plain_sql.SLOW_SELLING_PRODUCTS_SQL)
    assert_result_equal(products.slow_selling_products(spark, any_shop), expected_table)


def test_supplier_features_with_many_partitions(spark, any_shop):
    assert_result_equal(
        SUPPLIERS.entities(spark, any_shop),
        ExpectedResults(any_shop).sql(plain_sql.SUPPLIER_FEATURES_SQL),
    )


def test_country_features_with_many_partitions(spark, shop):
    assert_result_equal(
        COUNTRIES.entities(spark, shop),
        ExpectedResults(shop).sql(plain_sql.COUNTRY_FEATURES_SQL),
    )


def test_estimate_eps_sizes_supplier_shuffles(sized_shuffles):
    assert ["product_id", "supplier_id"] in sized_shuffles(tuning.estimate_eps)


def test_feature_diagnostics_sizes_shuffles_for_all_three_flows(sized_shuffles):
    assert sized_shuffles(tuning.feature_diagnostics) == [
        ["order_id", "product_id", "supplier_id"]
    ]


def test_country_features_size_join_shuffle(sized_shuffles):
    assert sized_shuffles(COUNTRIES.entities) == [["order_id"]]


@pytest.mark.parametrize(
    "job",
    [
        history.feature_drift,
        history.segment_lineage,
        history.segment_migration,
        history.segment_products_by_year,
        history.segment_stability,
        products.slow_selling_products,
        refresh.assign_new_products,
        products.product_point_bins,
        products.product_points,
        products.product_profile,
        products.product_segment_quality,
        products.typical_products,
        tuning.cluster_products,
        tuning.cluster_products_approx,
        tuning.estimate_eps_sampled,
        products.explain_niche_products,
        refresh.extend_product_clusters,
        tuning.product_knee,
    ],
    ids=lambda job: job.__name__,
)
def test_product_jobs_size_shuffles_by_line_count(sized_shuffles, job):
    assert {tuple(keys) for keys in sized_shuffles(job)} == {("order_id", "product_id")}
