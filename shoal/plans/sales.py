"""Sales reporting by segment."""

from pyspark.sql import DataFrame, SparkSession

from shoal.features.products import join_order_headers
from shoal.functions.sql import (
    LINE_AMOUNT,
    ORDER_MONTH,
    ORDER_YEAR,
    OUTLIER,
    aliased_columns,
)
from shoal.operators.joins import lookup_join
from shoal.operators.staging import Sized, collect_stats, materialize
from shoal.plans.flows import COUNTRIES, PRODUCTS, SUPPLIERS
from shoal.session import run_concurrently
from shoal.sources.store import Replace, Store
from shoal.sources.tables import Source, Tables, open_tables

# HyperLogLog sketches with 2^15 registers have a standard error of about 0.6%.
REACH_SKETCH_BITS = 15


def label_order_lines(
    spark: SparkSession, source: Source, output: str | None = None
) -> DataFrame:
    """Publish all order lines with their product, supplier and country segments, partitioned by month.

    A label is null if any join key needed to look it up is null or unmatched.
    """
    tables = open_tables(spark, source)
    lines = tables.read("order_details")
    headers = tables.read("order_headers", "order_date")
    product_labels, supplier_labels, order_labels = run_concurrently(
        spark,
        lambda: PRODUCTS.run(spark, tables).labels("product_cluster"),
        lambda: SUPPLIERS.run(spark, tables).labels("supplier_cluster"),
        lambda: _label_orders(
            tables,
            headers.selectExpr(
                "order_id", "customer_id", f"{ORDER_MONTH} AS order_month"
            ),
        ),
    )
    product_suppliers = lookup_join(
        tables.read("products").select("product_id", "supplier_id"),
        supplier_labels,
        ["supplier_id"],
        "left",
    )
    catalog = materialize(
        product_labels.frame.join(product_suppliers.drop("supplier_id"), "product_id")
    )

    cluster_columns = ["product_cluster", "supplier_cluster", "country_cluster"]
    any_outlier_expr = (
        f"({OUTLIER} IN ({', '.join(cluster_columns)})) IS TRUE AS any_outlier"
    )
    labelled_lines = lookup_join(
        lookup_join(lines, order_labels, ["order_id"], "left"),
        catalog,
        ["product_id"],
        "left",
        like=lines,
    )
    store = Store.at(spark, output, "labelled_lines")
    columns = [*lines.columns, "order_month", *cluster_columns, any_outlier_expr]
    store.commit(
        {
            "lines": Replace(
                labelled_lines.selectExpr(*columns), partition_by="order_month"
            )
        }
    )
    return store.read("lines")


def segment_sales_matrix(spark: SparkSession, source: Source) -> DataFrame:
    """Aggregate line count, order count and revenue by country segment and product segment."""
    tables = open_tables(spark, source)
    product_labels, order_labels = run_concurrently(
        spark,
        lambda: PRODUCTS.run(spark, tables).labels("product_cluster"),
        lambda: _label_orders(tables, tables.read("order_headers")),
    )
    order_sales = (
        lookup_join(tables.read("order_details"), product_labels, ["product_id"])
        .groupBy("order_id", "product_cluster")
        .agg(*aliased_columns(n_lines="count(*)", revenue=f"sum({LINE_AMOUNT})"))
    )
    segment_sales = materialize(
        order_sales.join(
            order_labels.frame.filter("country_cluster IS NOT NULL"), "order_id"
        )
        .groupBy("country_cluster", "product_cluster")
        .agg(
            *aliased_columns(
                n_lines="sum(n_lines)",
                n_orders="count(*)",
                revenue="coalesce(sum(revenue), 0)",
            )
        )
    )
    totals = segment_sales.derive(
        segment_sales.frame.groupBy("country_cluster").agg(
            *aliased_columns(total="sum(revenue)")
        )
    )
    share_expr = "try_divide(revenue, total) AS revenue_share"
    return lookup_join(segment_sales.frame, totals, ["country_cluster"]).selectExpr(
        *segment_sales.frame.columns, share_expr
    )


def segment_reach_approx(spark: SparkSession, source: Source) -> DataFrame:
    """Estimate the distinct customer count of each product segment, per year and overall (period `all`)."""
    tables = open_tables(spark, source)
    headers = tables.read("order_headers", "order_date").filter(
        "customer_id IS NOT NULL"
    )
    headers = headers.selectExpr(
        "order_id", "xxhash64(customer_id) AS customer", f"{ORDER_YEAR} AS year"
    )
    lines = tables.read("order_details").select("order_id", "product_id")
    product_labels = PRODUCTS.run(spark, tables).labels()
    sales = lookup_join(
        join_order_headers(lines, headers, "inner"),
        product_labels,
        ["product_id"],
        like=lines,
    )
    return (
        sales.groupBy("cluster", "year")
        .agg(
            *aliased_columns(
                n_lines="count(*)",
                sketch=f"hll_sketch_agg(customer, {REACH_SKETCH_BITS})",
            )
        )
        .selectExpr("*", "explode(array_compact(array('all', string(year)))) AS period")
        .groupBy("cluster", "period")
        .agg(
            *aliased_columns(
                n_lines="sum(n_lines)",
                n_customers="hll_sketch_estimate(hll_union_agg(sketch))",
            )
        )
    )


def _label_orders(tables: Tables, headers: DataFrame) -> Sized:
    """Replace `customer_id` in the order headers with `country_cluster`. Null countries are also labelled."""
    country_labels = COUNTRIES.run(tables.spark, tables).labels("country_cluster")
    customers = collect_stats(tables.read("customers"))
    customer_labels = customers.derive(
        lookup_join(customers.frame, country_labels, ["country"], null_safe=True).drop(
            "country"
        )
    )
    return materialize(
        lookup_join(headers, customer_labels, ["customer_id"], "left").drop(
            "customer_id"
        )
    )
