"""Jobs that segment products by order history and identify niche products (outliers)."""

from dataclasses import asdict

from pyspark.sql import DataFrame, SparkSession

from shoal.features.products import (
    PRODUCT_FEATURES,
    Demand,
    features_from_summaries,
    monthly_summaries,
    count_product_orders_and_customers,
    compute_seasonal_profiles,
    join_order_headers,
)
from shoal.operators import geometry, profiles
from shoal.operators.approximate import approximate_most_similar
from shoal.operators.baskets import partner_statistics
from shoal.operators.co_purchases import Affinity, co_purchase_clusters
from shoal.operators.distributions import lower_quantile
from shoal.operators.joins import lookup_join
from shoal.operators.segmentation import segment_groups
from shoal.operators.staging import checkpoint, collect_stats
from shoal.plans.flows import PRODUCTS
from shoal.sources.store import Replace, Store
from shoal.sources.tables import Source, Tables, WarehouseTables, open_tables

OUTLIER_COLUMNS = ("product_id", "product_name", "avg_price", "order_count")
CHART_AXES = ("z_avg_price", "z_order_count")


def product_features(spark: SparkSession, source: Source) -> DataFrame:
    """Compute each product's average sale price, order count, average quantity and distinct customer count."""
    return PRODUCTS.entities(spark, source)


def segment_products(
    spark: SparkSession,
    source: Source,
    output: str | None = None,
    eps: float | None = None,
    min_samples: int | None = None,
) -> DataFrame:
    """Cluster products by order history, assigning outliers to cluster -1.

    Atomically publishes `labels`, `profile`, `outliers` and `points` (the chart data).
    """
    segmentation = PRODUCTS.run(spark, source, eps, min_samples)
    reports = {
        "profile": profiles.cluster_profile(segmentation.points, PRODUCT_FEATURES),
        "outliers": profiles.select_outliers(segmentation.labelled, OUTLIER_COLUMNS),
        "points": profiles.cluster_points(
            segmentation.points, "product_id", CHART_AXES
        ),
    }
    return PRODUCTS.publish(segmentation, output, reports).read("labels")


def segment_parts(
    spark: SparkSession, folder: str, output: str | None = None
) -> DataFrame:
    """Run the product segmentation on the `part`, `lineitem` and `orders` files of a warehouse."""
    return segment_products(spark, WarehouseTables(spark, folder), output)


def segment_products_by_category(spark: SparkSession, source: Source) -> DataFrame:
    """Segment each category independently, so products are only compared within their category."""
    tables = open_tables(spark, source)
    products = tables.read("products", "category_id", only=["product_id"])
    categories = tables.read("categories")
    entities = PRODUCTS.build(
        products, tables.read("order_details"), tables.read("order_headers")
    )
    labelled = segment_groups(
        entities,
        "product_id",
        PRODUCT_FEATURES,
        ["category_id"],
        PRODUCTS.min_samples,
        fill=True,
    )
    enriched = lookup_join(labelled, collect_stats(categories), ["category_id"], "left")
    return enriched.select(
        "product_id", "category_id", "category_name", "eps", "cluster"
    )


def product_profile(spark: SparkSession, source: Source) -> DataFrame:
    """Return the size and mean feature values of each product segment."""
    return profiles.cluster_profile(
        PRODUCTS.run(spark, source).points, PRODUCT_FEATURES
    )


def niche_products(spark: SparkSession, source: Source) -> DataFrame:
    """Return the outlier products, which belong to no segment."""
    return profiles.select_outliers(
        PRODUCTS.run(spark, source).labelled, OUTLIER_COLUMNS
    )


def product_points(
    spark: SparkSession, source: Source, axes: tuple[str, ...] = CHART_AXES
) -> DataFrame:
    """Return each product's chart coordinates and segment. `axes` names two or three raw or `z_`-scaled features."""
    return profiles.cluster_points(
        PRODUCTS.run(spark, source).points, "product_id", axes
    )


def product_point_bins(
    spark: SparkSession, source: Source, width: float = 0.05
) -> DataFrame:
    """Bin the chart points into counts per grid cell, so the chart scales to any number of products."""
    return profiles.cluster_point_bins(
        product_points(spark, source), width
    ).withColumnRenamed("size", "n_products")


def product_segment_quality(spark: SparkSession, source: Source) -> DataFrame:
    """Measure the cohesion and separation of each product segment."""
    return geometry.cluster_quality(PRODUCTS.run(spark, source))


def typical_products(spark: SparkSession, source: Source, count: int = 5) -> DataFrame:
    """Return the `count` products nearest to each segment's centroid."""
    representatives = geometry.cluster_representatives(
        PRODUCTS.run(spark, source), count
    )
    return representatives.select(
        "cluster", "rank", "product_id", "product_name", "distance"
    )


def explain_niche_products(spark: SparkSession, source: Source) -> DataFrame:
    """Return each outlier's distance to the nearest segment and the feature that deviates most."""
    return geometry.explain_outliers(PRODUCTS.run(spark, source))


def similar_products(spark: SparkSession, source: Source, count: int = 5) -> DataFrame:
    """Find each product's nearest neighbours by order history, considering only products with sales."""
    return geometry.find_most_similar(
        PRODUCTS.space(PRODUCTS.entities(spark, source)), count, among="order_count > 0"
    )


def similar_demand_approx(
    spark: SparkSession, source: Source, count: int = 5
) -> DataFrame:
    """Find each product's approximate nearest neighbours by distribution of orders across calendar months."""
    tables = open_tables(spark, source)
    headers = tables.read("order_headers", "order_date")
    seasonal_profiles = compute_seasonal_profiles(
        *_read_product_and_order_ids(tables), headers
    )
    return approximate_most_similar(seasonal_profiles, "product_id", "profile", count)


def slow_selling_products(
    spark: SparkSession, source: Source, percent: int = 20
) -> DataFrame:
    """Return the bottom `percent`% of products by order count, including ties, with their last order date."""
    tables = open_tables(spark, source)
    products = tables.read("products", only=PRODUCTS.product_columns)
    headers = tables.read("order_headers", "order_date")
    order_dates = headers.selectExpr(
        "order_id", "customer_id", "to_date(order_date) AS last_order_day"
    )
    lines = tables.read("order_details")
    counts = count_product_orders_and_customers(
        join_order_headers(lines, order_dates),
        latest=["last_order_day"],
        demand=Demand.of(lines),
    )
    activity = checkpoint(
        products.join(counts, "product_id", "left").fillna(
            0, ["order_count", "unique_customers"]
        )
    )
    threshold = lower_quantile(activity, "order_count", percent) or 0
    return activity.filter(f"order_count <= {threshold}").selectExpr(
        "*", f"{threshold}L AS threshold"
    )


def unusual_product_combinations(spark: SparkSession, source: Source) -> DataFrame:
    """Compute co-purchase statistics per product, including how many products share exactly one order with it."""
    return partner_statistics(*_read_product_and_order_ids(open_tables(spark, source)))


def co_purchase_groups(
    spark: SparkSession,
    source: Source,
    output: str | None = None,
    min_orders: int = Affinity.min_orders,
    one_in: int = Affinity.one_in,
    min_samples: int = 5,
) -> DataFrame:
    """Cluster products that are frequently bought together, assigning outliers to cluster -1.

    Two products are neighbours if they share at least `min_orders` orders and the Jaccard similarity of
    their order sets is at least 1 / `one_in`. Publishes the `labels`.
    """
    affinity = Affinity(min_orders, one_in)
    store = Store.at(spark, output, "co_purchases")
    labels = co_purchase_clusters(
        *_read_product_and_order_ids(open_tables(spark, source)), affinity, min_samples
    )
    store.commit({"labels": labels}, **asdict(affinity), min_samples=min_samples)
    return store.read("labels")


def product_features_approx(
    spark: SparkSession, source: Source, output: str | None = None
) -> DataFrame:
    """Publish mergeable `monthly_summaries` and derive product features from them using approximate counts."""
    tables = open_tables(spark, source)
    products = tables.read("products", only=PRODUCTS.product_columns)
    store = Store.at(spark, output, "product_summaries")
    summaries = monthly_summaries(
        tables.read("order_details", "recorded_at"), tables.read("order_headers")
    )
    store.commit(
        {"monthly_summaries": Replace(summaries, partition_by="recorded_month")}
    )
    return features_from_summaries(products, store.read("monthly_summaries"))


def _read_product_and_order_ids(tables: Tables) -> tuple[DataFrame, DataFrame]:
    return tables.read("products", only=["product_id"]), tables.read(
        "order_details", only=["order_id", "product_id"]
    )
