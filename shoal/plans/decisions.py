"""Decision-support jobs built on the segments: supplier exit analysis and product recommendations."""

from pyspark.sql import DataFrame, SparkSession

from shoal.features.products import join_order_headers
from shoal.functions.sql import LINE_AMOUNT, OUTLIER, double, aliased_columns
from shoal.operators.dbscan import effective_radius
from shoal.operators.joins import HotKeys, lookup_join
from shoal.operators.neighbors import nearest
from shoal.operators.recommendations import recommend_popular_products
from shoal.operators.segmentation import Segmentation
from shoal.operators.staging import Sized, checkpoint, materialize_if_small, materialize
from shoal.operators.tiles import TiledPoints, point_expr
from shoal.plans.flows import COUNTRIES, PRODUCTS
from shoal.plans.suppliers import low_contribution_suppliers
from shoal.session import MAX_TASK_ROWS, run_concurrently, size_limit
from shoal.sources.store import Store
from shoal.sources.tables import Source, open_tables


def supplier_exit_impact(
    spark: SparkSession, source: Source, output: str | None = None, share: float = 0.05
) -> DataFrame:
    """Estimate the impact of dropping all low-contribution suppliers, returning one row per dropped supplier.

    A sold product is replaceable if a remaining supplier sells one in the same category whose order history
    lies within the product segmentation's eps. Products with no replacement are published as
    `irreplaceable`, and their revenue and customers are reported as at risk.
    """
    tables = open_tables(spark, source)
    catalog = tables.read("products", "category_id", only=["product_id", "supplier_id"])
    suppliers, products = run_concurrently(
        spark,
        lambda: materialize(
            low_contribution_suppliers(spark, tables, share).select(
                "supplier_id", "is_low"
            )
        ),
        lambda: PRODUCTS.run(spark, tables),
    )
    affected_products = _with_replaceability(
        products, lookup_join(catalog, suppliers, ["supplier_id"])
    )
    irreplaceable = affected_products.derive(
        affected_products.frame.filter("is_irreplaceable").select(
            "product_id", "supplier_id"
        )
    )
    Store.at(spark, output, "supplier_exit").commit(
        {"irreplaceable": irreplaceable.frame}, **products.facts
    )

    sales = lookup_join(tables.read("order_details"), irreplaceable, ["product_id"])
    orders = checkpoint(
        sales.groupBy("supplier_id", "order_id").agg(
            *aliased_columns(amount=f"sum({LINE_AMOUNT})")
        )
    )
    risk_metrics = join_order_headers(orders, tables.read("order_headers")).groupBy(
        "supplier_id"
    )
    risk_metrics = risk_metrics.agg(
        *aliased_columns(
            revenue_at_risk="sum(amount)",
            customers_at_risk="count(DISTINCT customer_id)",
        )
    )
    product_counts = affected_products.frame.groupBy("supplier_id")
    product_counts = product_counts.agg(
        *aliased_columns(
            n_sold="count(*)", n_irreplaceable="count_if(is_irreplaceable)"
        )
    )
    report = (
        suppliers.frame.filter("is_low")
        .join(product_counts, "supplier_id", "left")
        .join(risk_metrics, "supplier_id", "left")
    )
    return report.select(
        "supplier_id",
        *aliased_columns(
            **{column: f"coalesce({column}, 0)" for column in report.columns[2:]}
        ),
    )


def recommend_from_peer_countries(
    spark: SparkSession, source: Source, count: int = 5
) -> DataFrame:
    """Recommend the most widely bought products in each customer's country segment that they have never ordered.

    Each outlier country is treated as a separate market. Customers in countries without sales get no recommendations.
    """
    tables = open_tables(spark, source)
    countries = COUNTRIES.run(spark, tables).space.points
    markets = countries.select(
        "country", f"if(cluster = {OUTLIER}, -1 - _id, cluster) AS market"
    )
    customers = materialize(
        lookup_join(
            tables.read("customers"), markets, ["country"], null_safe=True
        ).drop("country")
    )
    orders = materialize(
        lookup_join(tables.read("order_headers"), customers, ["customer_id"])
    )
    lines = tables.read("order_details").select("order_id", "product_id")
    catalog = materialize_if_small(tables.read("products", only=["product_id"]))
    estimated_rows, hot_orders, hot_products = _estimate_workload(lines)
    matched_lines = lookup_join(
        lines, catalog, ["product_id"], "semi", like=hot_products, size=estimated_rows
    )
    purchases = lookup_join(
        matched_lines,
        orders,
        ["order_id"],
        like=hot_orders,
        size=estimated_rows + orders.rows,
    )
    return recommend_popular_products(
        customers.frame, purchases, count, hot_products, estimated_rows
    )


def _estimate_workload(lines: DataFrame) -> tuple[int, HotKeys, HotKeys]:
    """Estimate the order line count and the hot order and product keys from a single sample, for task sizing."""
    max_task_rows = size_limit(lines.sparkSession, MAX_TASK_ROWS)
    fraction = HotKeys.sample_share(max_task_rows)
    sample = materialize(lines.sample(fraction, seed=0))
    hot_orders, hot_products = (
        HotKeys.in_sample(sample.frame, [key], max_task_rows)
        for key in ("order_id", "product_id")
    )
    return round(sample.rows / fraction), hot_orders, hot_products


def _with_replaceability(products: Segmentation, catalog: DataFrame) -> Sized:
    """Return the sold products of exiting suppliers with an `is_irreplaceable` flag, searching within each category."""
    sold = products.points.filter("order_count > 0").join(catalog, "product_id")
    sold = materialize(
        sold, leaving="count_if(is_low)", remaining="count_if(NOT is_low)"
    )
    categories = materialize(
        sold.frame.groupBy("category_id").agg(*aliased_columns(_group="min(_id)"))
    )
    points = lookup_join(
        sold.frame, categories, ["category_id"], null_safe=True
    ).selectExpr(
        "_id",
        "product_id",
        "supplier_id",
        "is_low",
        point_expr(products.space.scale.columns, "_group"),
    )
    radius2 = double(effective_radius(products.eps) ** 2)
    remaining_products = Sized(
        points.filter("NOT is_low").select("_id", "_point"), sold.totals["remaining"]
    )
    affected_products = Sized(
        points.filter("is_low").selectExpr("*", f"{radius2} AS _reach2"),
        sold.totals["leaving"],
    )
    is_irreplaceable = (
        f"(get(_near, 0).dist2 <= {radius2}) IS NOT TRUE AS is_irreplaceable"
    )
    return nearest(TiledPoints.build(remaining_products), 1, affected_products).select(
        "product_id", "supplier_id", is_irreplaceable
    )
