"""Order pattern features per order, customer and country.

Countries are matched exactly. Null and the empty string are each treated as a separate country.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame

from shoal.features.totals import (
    AMOUNT_TOTALS,
    MEAN_AMOUNT,
    MEAN_QUANTITY,
    QUANTITY_TOTALS,
    sum_columns,
)
from shoal.functions.sql import LINE_AMOUNT, ORDER_MONTH, aliased_columns
from shoal.operators.joins import lookup_join, repartition_by_keys
from shoal.operators.staging import collect_stats

PATTERN_FEATURES = ("total_orders", "avg_order_amount", "avg_products_per_order")
WHOLE_ORDER_FEATURES = ("total_orders", "amount_per_order", "products_per_order")
ORDER_FEATURES = ("amount", "units", "product_count")

PATTERN_TOTALS = {**AMOUNT_TOTALS, **QUANTITY_TOTALS}
PATTERN_FEATURE_EXPRS = (
    "total_orders",
    f"{MEAN_AMOUNT} AS avg_order_amount",
    f"{MEAN_QUANTITY} AS avg_products_per_order",
)


def order_features(lines: DataFrame) -> DataFrame:
    """Compute `amount`, `units` and the distinct product count for each order that has lines."""
    items = lines.groupBy("order_id", "product_id").agg(
        *aliased_columns(amount=f"sum({LINE_AMOUNT})", units="sum(quantity)")
    )
    aggs = aliased_columns(
        amount="coalesce(sum(amount), 0)",
        units="coalesce(sum(units), 0)",
        product_count="count(*)",
    )
    return items.groupBy("order_id").agg(*aggs)


def get_order_countries(customers: DataFrame, headers: DataFrame) -> DataFrame:
    """Return the `country` of each order that has a matching customer."""
    countries = collect_stats(customers.select("customer_id", "country"))
    return lookup_join(
        headers.select("order_id", "customer_id"), countries, ["customer_id"]
    ).select("order_id", "country")


def country_features(
    customers: DataFrame, headers: DataFrame, lines: DataFrame
) -> DataFrame:
    """Compute the `PATTERN_FEATURES` for each country with sales.

    `total_orders` counts the orders that have lines. Despite their names, `avg_order_amount` (price
    times quantity) and `avg_products_per_order` (quantity) are averaged per order line;
    use `country_order_features` for per-order averages.
    """
    return _compute_pattern_features(customers, headers, lines, ["country"])


def customer_features(
    customers: DataFrame, headers: DataFrame, lines: DataFrame
) -> DataFrame:
    """Compute the same features as `country_features` for each customer with sales."""
    return _compute_pattern_features(
        customers, headers, lines, ["customer_id", "country"]
    )


def monthly_country_features(
    customers: DataFrame, headers: DataFrame, lines: DataFrame
) -> DataFrame:
    """Compute `country_features` per `order_month`, excluding orders with a null date."""
    dated_headers = headers.filter("order_date IS NOT NULL").selectExpr(
        "*", f"{ORDER_MONTH} AS order_month"
    )
    return _compute_pattern_features(
        customers, dated_headers, lines, ["order_month", "country"]
    )


def country_order_features(
    customers: DataFrame, headers: DataFrame, lines: DataFrame
) -> DataFrame:
    """Compute the order count, and the mean amount and product count per order, for each country with sales."""
    orders = order_features(lines).drop("units")
    return _aggregate_order_totals(customers, headers, orders, ["country"]).selectExpr(
        "country",
        "total_orders",
        "amount / total_orders AS amount_per_order",
        "product_count / total_orders AS products_per_order",
    )


def aggregate_pattern_totals(
    customers: DataFrame, headers: DataFrame, lines: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Aggregate `total_orders` and the `PATTERN_TOTALS` by the given customer or header columns."""
    return _aggregate_order_totals(
        customers,
        headers,
        lines.groupBy("order_id").agg(*aliased_columns(**PATTERN_TOTALS)),
        keys,
    )


def _compute_pattern_features(
    customers: DataFrame, headers: DataFrame, lines: DataFrame, keys: Sequence[str]
) -> DataFrame:
    return aggregate_pattern_totals(customers, headers, lines, keys).selectExpr(
        *keys, *PATTERN_FEATURE_EXPRS
    )


def _aggregate_order_totals(
    customers: DataFrame, headers: DataFrame, orders: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Sum per-order totals by `keys`, pre-aggregating by customer so that each join has one row per key."""
    total_cols = [column for column in orders.columns if column != "order_id"]
    header_keys = [key for key in keys if key not in customers.columns]
    shuffle_rows = 2 * headers.count()
    orders, headers = (
        repartition_by_keys(df, ["order_id"], shuffle_rows) for df in (orders, headers)
    )
    grouped_orders = orders.join(headers, "order_id").groupBy(
        "customer_id", *header_keys
    )
    customer_totals = grouped_orders.agg(
        *sum_columns(total_cols), *aliased_columns(total_orders="count(*)")
    )
    return (
        customer_totals.join(customers, "customer_id")
        .groupBy(*keys)
        .agg(*sum_columns([*total_cols, "total_orders"]))
    )
