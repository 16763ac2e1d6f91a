"""Supplier features: product count, units sold, price, and order or customer counts."""

from pyspark.sql import DataFrame

from shoal.errors import SchemaError
from shoal.features.products import aggregate_product_totals
from shoal.features.totals import MEAN_PRICE, PRICE_TOTALS, sum_columns
from shoal.functions.sql import double, aliased_columns
from shoal.operators.joins import HotKeys, lookup_join_materialized
from shoal.operators.staging import Sized, materialize
from shoal.session import MAX_TASK_ROWS, size_limit

SUPPLIER_FEATURES = ("product_count", "total_sales", "avg_price", "customer_count")
SUPPLIER_SALES_FEATURES = (
    "product_count",
    "total_sales",
    "avg_sale_price",
    "avg_customers",
)


def supplier_features(
    suppliers: DataFrame, products: DataFrame, lines: DataFrame
) -> DataFrame:
    """Return every supplier, even those without sales, with its name and non-null `SUPPLIER_FEATURES`.

    `total_sales` is in units. `avg_price` is the mean list price weighted by each product's line count,
    with a weight of 1 for unsold products. Despite its name, `customer_count` counts distinct orders;
    use `supplier_sales_features` for actual sale prices and customer counts.
    """
    if "supplier_id" not in products.columns:
        raise SchemaError(
            "products.supplier_id is missing; where order lines name the supplier, segment by line"
        )
    supplier_products = products.filter("supplier_id IS NOT NULL")
    supplier_lookup = supplier_products.select("product_id", "supplier_id")
    orders = lookup_join_materialized(
        lines.select("order_id", "product_id"), supplier_lookup, ["product_id"]
    )
    return features_from_offers(
        suppliers,
        supplier_products.join(aggregate_product_sales(lines), "product_id", "left"),
        orders,
    )


def supplier_features_by_line(
    suppliers: DataFrame, products: DataFrame, lines: DataFrame
) -> DataFrame:
    """Compute `supplier_features` from each order line's `supplier_id`, allowing multiple suppliers per product.

    A sale is attributed only to the supplier on its line. Lines with no matching product are excluded.
    """
    prices = products.select("product_id", "unit_price")
    sales = lookup_join_materialized(
        lines.select("order_id", "product_id", "supplier_id", "quantity"),
        prices,
        ["product_id"],
    )
    aggs = aliased_columns(
        line_count="count(*)", units="sum(quantity)", unit_price="max(unit_price)"
    )
    return features_from_offers(
        suppliers, sales.groupBy("supplier_id", "product_id").agg(*aggs), sales
    )


def supplier_sales_features(
    suppliers: DataFrame, products: DataFrame, lines: DataFrame, headers: DataFrame
) -> DataFrame:
    """Compute non-null `SUPPLIER_SALES_FEATURES` for each supplier.

    `avg_sale_price` is the mean price over all lines of the supplier's products. `avg_customers` is the
    mean number of distinct customers per product, with unsold products counted as 0.
    """
    product_totals = aggregate_product_totals(lines, headers)
    supplier_totals = (
        products.join(product_totals, "product_id", "left")
        .groupBy("supplier_id")
        .agg(
            *aliased_columns(product_count="count(*)"),
            *sum_columns([*PRICE_TOTALS, "quantity_sum", "unique_customers"]),
        )
    )
    return suppliers.join(supplier_totals, "supplier_id", "left").selectExpr(
        "supplier_id",
        "coalesce(product_count, 0) AS product_count",
        "coalesce(quantity_sum, 0) AS total_sales",
        f"coalesce({MEAN_PRICE}, 0) AS avg_sale_price",
        "coalesce(unique_customers / product_count, 0) AS avg_customers",
    )


def aggregate_product_sales(lines: DataFrame) -> DataFrame:
    """Aggregate `line_count` and `units` for each sold product."""
    return lines.groupBy("product_id").agg(
        *aliased_columns(line_count="count(*)", units="sum(quantity)")
    )


def features_from_offers(
    suppliers: DataFrame, offers: DataFrame, orders: DataFrame
) -> DataFrame:
    """Build supplier features from supplier-product totals and the (`supplier_id`, `order_id`) of every line."""
    weight = "coalesce(line_count, 1)"
    supplier_totals = offers.groupBy("supplier_id").agg(
        *aliased_columns(
            product_count="count(*)",
            total_sales="sum(units)",
            avg_price=f"sum(unit_price * {weight}) / sum({weight}) FILTER (WHERE unit_price IS NOT NULL)",
            _lines="sum(line_count)",
        )
    )
    supplier_totals = materialize(supplier_totals, lines="coalesce(sum(_lines), 0)")
    joined = suppliers.join(supplier_totals.frame, "supplier_id", "left").join(
        _count_distinct_orders(orders, supplier_totals), "supplier_id", "left"
    )
    zero_filled = (
        f"coalesce({feature}, 0) AS {feature}" for feature in SUPPLIER_FEATURES
    )
    return joined.selectExpr(*suppliers.columns, *zero_filled)


def _count_distinct_orders(orders: DataFrame, supplier_totals: Sized) -> DataFrame:
    """Count distinct orders per supplier. Hot suppliers are salted by order, so their partial counts are additive."""
    max_task_rows = size_limit(orders.sparkSession, MAX_TASK_ROWS)
    hot_suppliers = supplier_totals.frame.filter(f"_lines > {max_task_rows}")
    hot_keys = HotKeys.in_sample(
        hot_suppliers,
        ["supplier_id"],
        max_task_rows,
        f"_lines * {double(HotKeys.sample_share(max_task_rows))}",
    )
    salted, partition_keys = hot_keys.share_out(
        orders.select("supplier_id", "order_id"),
        ["order_id"],
        supplier_totals.totals["lines"],
    )
    partials = salted.groupBy(*partition_keys).agg(
        *aliased_columns(customer_count="count(DISTINCT order_id)")
    )
    return partials.groupBy("supplier_id").agg(*sum_columns(["customer_count"]))
